"""Whole jobs on the smallest table set: summaries add up, reruns change nothing."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import churn
from tillroll.plans import ingest as ingest_plan
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import stored_warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_summary_adds_up_and_rerun_inserts_nothing(spark, small):
    wh = stored_warehouse(spark, new_run_dir(spark, "test-ingest"), small)
    raw = jobs.raw_as_stored(spark, small)
    first = {r.table_name: r for r in ingest_plan.ingest(raw, wh)}
    for r in first.values():
        if r.status == "loaded":
            assert r.offered == r.inserted + r.skipped
        if r.status == "not_run":
            assert r.skipped is None and r.violations is None and r.inserted == 0
    counts = {t: wh.read(t).count() for t in first}
    second = ingest_plan.ingest(raw, wh)
    assert all(r.inserted == 0 for r in second)
    assert {t: wh.read(t).count() for t in first} == counts


def test_churn_scores_rank_customers(spark, small):
    m = jobs.MartInputs(spark, small, materialize=True, label="test-churn")
    scored = jobs._scores(m)
    bounds = scored.agg(F.min("churn_score"), F.max("churn_score")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 1
    assert scored.where(F.col("churn_label") != (F.col("churn_score") >= 0.5)).count() == 0
    auc = churn.auc(scored, m.target(jobs.SNAPSHOT))
    assert auc is None or auc >= 0.65


def test_model_run_row(spark, small):
    row = jobs.model_evaluation(spark, small).collect()
    assert len(row) == 1
    metrics = json.loads(row[0].metrics)
    assert set(metrics) >= {"accuracy", "precision", "recall", "n"}
    assert row[0].status == "completed" and row[0].mlflow_run_id is None
    assert json.loads(row[0].parameters)["threshold"] == 0.5


def test_drift_row(spark, small):
    row = jobs.drift_report(spark, small).collect()
    assert len(row) == 1
    r = row[0]
    assert r.drift_detected == (float(r.psi_score) > 0.2)
    details = json.loads(r.details)
    assert len(details["edges"]) == 9 and len(details["current_shares"]) == 10


def test_feature_refresh_is_idempotent(spark, small):
    m = jobs.MartInputs(spark, small, materialize=True, label="test-refresh")
    wh = stored_warehouse(spark, new_run_dir(spark, "test-refresh-wh"), small)
    feats = m.snapshot(jobs.SNAPSHOT, missing_return_rate=None)
    keys = ["customer_id", "snapshot_date"]
    wh.upsert(feats, "customer_features")
    first = sorted(wh.read("customer_features").collect())
    wh.upsert(feats, "customer_features")
    assert sorted(wh.read("customer_features").collect()) == first
    assert wh.read("customer_features").groupBy(*keys).count().where("count > 1").count() == 0


def test_training_set_cleans_lines_once(spark, small):
    rows = jobs.churn_training_set(spark, small)
    assert not [f for f in rows.inputFiles() if "invoice_lines" in f]
