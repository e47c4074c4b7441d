from datetime import date
from decimal import Decimal

from tillroll.operators.predictions import check_predictions, stored_predictions

MAY, JUNE = date(2023, 5, 31), date(2023, 6, 30)


def test_one_faulty_row_refuses_its_batch(spark):
    rows = [
        (1, 1, "a", MAY, 0.12345), (2, 1, "b", MAY, 0.5), (3, 1, None, MAY, 0.9),
        (4, 2, "a", MAY, None), (5, 2, None, MAY, 0.1),
        (6, 3, "b", MAY, 0.7), (7, 3, "nobody", MAY, 0.7),
        (8, 4, "b", MAY, 0.7), (9, 4, "a", None, 0.7),
        (10, 5, "b", MAY, 0.7), (11, 5, "a", MAY, 10.0), (12, 5, "a", JUNE, float("nan")),
        (13, 6, "b", MAY, 0.7), (14, 6, "b", MAY, 0.8),
    ]
    predictions = spark.createDataFrame(rows, "prediction_id long, batch_no long, customer_id string, snapshot_date date, churn_score double")
    checked = check_predictions(predictions, spark.createDataFrame([("a",), ("b",), (None,)], "customer_id string"))
    faults = {r.prediction_id: r.violation for r in checked.collect() if r.violation}
    assert faults == {7: "foreign_key", 9: "not_null", 11: "overflow", 12: "overflow", 13: "unique", 14: "unique"}
    stored = sorted(tuple(r)[:1] + tuple(r)[4:] for r in stored_predictions(checked).collect())
    assert stored == [(2, Decimal("0.5000"), True), (3, Decimal("0.9000"), True), (4, None, None), (5, Decimal("0.1000"), False)]
