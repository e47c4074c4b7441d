"""Approximate counts and medians stay within their stated error against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs


def _close(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_by_column(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = jobs.raw_as_stored(spark, path)
    est = dict(jobs.approx_distinct_by_column(spark, path).collect())
    for c in raw.columns:
        col = F.nanvl(F.col(c), F.lit(None)) if c == "unit_price" else F.col(c)
        exact = raw.select(col.alias("x")).where("x is not null").distinct().count()
        assert _close(est[c], exact), c


def test_median_rank_within_tolerance(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    kept = jobs.kept_lines(spark, path).where("unit_price is not null")
    med = jobs.approx_median_price(spark, path)
    pos = kept.select("stock_code", "unit_price").join(med, "stock_code").groupBy("stock_code", "lines").agg(
        (F.count_if(F.col("unit_price") < F.col("approx_median")) + 1).alias("lo"),
        F.count_if(F.col("unit_price") <= F.col("approx_median")).alias("hi"))
    for r in pos.collect():
        mid, tol = math.ceil(r.lines / 2), max(1, 0.01 * r.lines)
        assert r.lo - tol <= mid <= r.hi + tol, r.stock_code
