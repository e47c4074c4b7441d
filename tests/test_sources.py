import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import one_per_rule
from tillroll.sources.raw import MissingColumnsError, read_raw, split_sheets, typed_lines, union_sheets


def test_union_keeps_lines_and_pads_missing_columns(spark):
    rows = one_per_rule(spark)
    first = rows.where("row_no <= 3")
    second = rows.where("row_no > 3").drop("country").withColumn("sheet_no", F.lit(1))
    both = union_sheets([first, second])
    assert both.count() == 6
    assert both.where(F.col("country").isNull()).count() == 3
    assert sorted(r.row_no for r in typed_lines(both).collect()) == [1, 2, 3, 4, 5, 6]


def test_split_then_union_round_trip(spark):
    rows = one_per_rule(spark).withColumn("sheet_no", (F.col("row_no") % 2).cast("int"))
    again = union_sheets(split_sheets(rows, [0, 1]))
    assert sorted(again.collect()) == sorted(rows.collect())


def test_missing_column_fails_before_reading_rows(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    path = os.path.join(folder, "lines.parquet")
    one_per_rule(spark).drop("invoice_date", "country").write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        read_raw(spark, path)
    assert "invoice_date" in str(err.value) and "country" in str(err.value)


def test_union_of_nothing_fails():
    with pytest.raises(ValueError):
        union_sheets([])
