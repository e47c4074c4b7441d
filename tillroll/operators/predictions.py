"""Delivered batches of churn scores: what is wrong with them, and what they leave stored.

A batch is stored whole or not at all, so one faulty row refuses its batch. Batches apply in
order of their number; a later score of a customer and snapshot replaces the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import try_decimal
from tillroll.schemas import TABLE_KEYS

KEY = TABLE_KEYS["customer_features"]
LIKELY = 0.5


def check_predictions(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Predictions with the score rounded as stored and their first ``violation``, null if there is none.

    Violations: ``not_null`` (no snapshot date), ``foreign_key`` (unknown customer), ``overflow``
    (a score that the column can't hold) and ``unique`` (repeated within the batch).
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    repeated = predictions.dropna(subset=KEY).groupBy("batch_no", *KEY).count().where("count > 1")
    score = try_decimal("churn_score", 5, 4)
    violation = (
        F.when(F.col("snapshot_date").isNull(), "not_null")
        .when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), "foreign_key")
        .when(F.col("churn_score").isNotNull() & score.isNull(), "overflow")
        .when(F.col("count").isNotNull(), "unique")
    )
    return (
        predictions.join(known, "customer_id", "left")
        .join(repeated, ["batch_no", *KEY], "left")
        .select("prediction_id", "batch_no", *KEY, score.alias("churn_score"), violation.alias("violation"))
    )


def stored_predictions(checked: DataFrame) -> DataFrame:
    """The rows that are stored once all faultless batches have been applied in order.

    Rows without a customer never replace each other.
    """
    refused = checked.where("violation is not null").select("batch_no").distinct()
    applied = checked.join(refused, "batch_no", "left_anti")
    scored = F.struct("batch_no", "prediction_id", "churn_score")
    latest = applied.where("customer_id is not null").groupBy(*KEY).agg(F.max_by(scored, "batch_no").alias("s")).select("s.*", *KEY)
    rows = latest.unionByName(applied.where("customer_id is null").drop("violation"))
    return rows.select("prediction_id", "batch_no", *KEY, "churn_score", (F.col("churn_score") >= LIKELY).alias("churn_label"))
