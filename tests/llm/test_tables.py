import pyarrow as pa

from tillroll.llm.tables import written


def test_large_rows_reach_python_in_small_batches(spark):
    def count(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    rows = spark.range(6, numPartitions=1).selectExpr("id", "repeat('x', 5000) AS text").mapInArrow(count, "n long")
    assert [r.n for r in written(rows, "small-batches", 1000).collect()] == [1] * 6
    assert [r.n for r in written(rows, "batches").collect()] == [6]
