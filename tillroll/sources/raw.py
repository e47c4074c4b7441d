"""Raw invoice line sources: typed scan, column validation and sheet union.

At scale the raw lines arrive as columnar files (one folder per export, one
sheet per file or partition). The scan keeps identifiers as text, declares every
type, and never infers a schema from the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import nan_to_null
from tillroll.schemas import RAW_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a raw source lacks required columns."""


def validate_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail, naming every absent column, unless all required columns are present.

    Names match exactly (case matters) and extra columns are allowed. Only the
    schema is inspected, so this costs no scan and runs before any processing.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing expected columns: {missing}")
    return df


def _typed(name: str) -> Column:
    field = RAW_SCHEMA[name]
    c = F.col(name).cast(field.dataType)
    if name == "unit_price":
        c = nan_to_null(c)
    return c.alias(name)


def typed_lines(df: DataFrame) -> DataFrame:
    """Project a raw frame onto the declared raw schema; a NaN price becomes null.

    Extra columns are dropped. Identifiers stay text exactly as stored.
    """
    validate_columns(df)
    return df.select(*[_typed(c) for c in RAW_COLUMNS])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as stored, after checking the required columns."""
    return validate_columns(spark.read.parquet(path))


def typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with the declared schema (NaN prices as null)."""
    return typed_lines(read_raw(spark, path))


def union_sheets(sheets: Iterable[DataFrame]) -> DataFrame:
    """Bag union of sheets aligned by column name; a column absent from one is null there.

    Each sheet keeps its own ``sheet_no`` and ``row_no``, so source order survives
    and repeated lines stay. Validation runs on the union of the headers, so a
    column missing from only one sheet passes as nulls.
    """
    sheets = list(sheets)
    if not sheets:
        raise ValueError("no sheets to combine")
    out = sheets[0]
    for s in sheets[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def split_sheets(df: DataFrame, sheet_numbers: Iterable[int]) -> list[DataFrame]:
    """One frame per sheet of a combined raw table."""
    return [df.where(F.col("sheet_no") == n) for n in sheet_numbers]
