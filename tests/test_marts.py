import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import drift, features
from tillroll.operators.demand import demand_forecast


def test_exact_percentiles_of_many_and_of_repeated_values(spark):
    rng = np.random.default_rng(8)
    columns = {
        "spread": rng.lognormal(5, 3, 20_000),
        "ties": rng.integers(0, 4, 20_000) + np.where(rng.random(20_000) < 0.02, rng.random(20_000), 0),
        "two": np.repeat([1.0, 2.0], 10_000),
        "one": np.full(20_000, 7.0),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5)
    for name, values in columns.items():
        assert drift.exact_percentiles(df, name, few=20) == pytest.approx(np.percentile(values, range(10, 100, 10)).tolist(), rel=1e-12), name
    assert drift.exact_percentiles(df.limit(0), "one") == [None] * 9


def test_exact_percentiles_match_numpy(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.5, 8.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = drift.exact_percentiles(df, "v")
    exp = list(np.percentile(values, [10, 20, 30, 40, 50, 60, 70, 80, 90]))
    assert all(math.isclose(a, b) for a, b in zip(got, exp))


def test_psi_matches_direct_formula(spark):
    base = [float(x) for x in range(1, 101)]
    cur = [float(x) * 1.5 for x in range(1, 81)]
    b = spark.createDataFrame([(v,) for v in base], "v double")
    c = spark.createDataFrame([(v,) for v in cur], "v double")
    rep = drift.psi_report(b, c, "v")
    edges = list(np.percentile(base, [10, 20, 30, 40, 50, 60, 70, 80, 90]))

    def shares(vals):
        bins = [sum(1 for e in edges if v > e) for v in vals]
        return [max(bins.count(k) / len(vals), 1e-4) for k in range(10)]

    e, a = shares(base), shares(cur)
    assert math.isclose(rep["psi"], sum((x - y) * math.log(x / y) for x, y in zip(a, e)))


def test_forecast_uses_previous_weeks_only(spark):
    monday = dt.date(2024, 1, 1)
    rows = [("A", monday + dt.timedelta(weeks=w), u, None) for w, u in [(0, 10), (1, 20), (3, 40)]]
    weekly = spark.createDataFrame(rows, "stock_code string, week_start date, units_sold int, revenue decimal(12,2)")
    out = {r.week_start: r for r in demand_forecast(weekly).collect()}
    assert len(out) == 4
    assert out[monday].forecast_units is None and out[monday].forecast_lower is None
    w1 = out[monday + dt.timedelta(weeks=1)]
    assert w1.forecast_units == 10 and w1.forecast_upper is None
    w2 = out[monday + dt.timedelta(weeks=2)]
    sd = float(np.std([10, 20], ddof=1))
    assert w2.units_sold == 0 and w2.forecast_units == 15
    assert w2.forecast_upper == round(15 + 1.96 * sd) and w2.forecast_lower == max(0, round(15 - 1.96 * sd))


def test_feature_history_equals_each_snapshot(spark, data_root):
    m = jobs.MartInputs(spark, os.path.join(data_root, "sf0.001"))
    hist = features.feature_history(m.history, m.orders, "2022-01-31", "2023-11-30")
    for snap in ["2022-01-31", "2022-12-31", "2023-06-30", "2023-11-30"]:
        rfm = features.rfm_features(m.orders, snap)
        act = features.activity_features(m.history, rfm, snap)
        exp = rfm.join(act.drop("snapshot_date"), "customer_id")
        got = hist.where(F.col("snapshot_date") == F.lit(dt.date.fromisoformat(snap)))
        cols = ["customer_id", "recency_days", "frequency", "monetary_value", "avg_order_value", "days_active"]
        assert sorted(got.select(cols).collect()) == sorted(exp.select(cols).collect()), snap
