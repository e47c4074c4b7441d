"""Cleaning rules for raw invoice lines, with a reason for every rejected line.

Five row rules run on untrimmed values, in order, and a line's reason is the
first rule it fails; a null value fails no rule except ``missing_customer``.
Among lines passing all five, repeated lines (same invoice, stock code, quantity,
price and time, nulls equal) keep only the first in source order. Kept lines then
get their text tidied: outer whitespace stripped and descriptions title-cased.

Each rule is one expression, so the five filters fuse into one codegen stage and
are pushed toward the scan. Only lines that pass them can repeat each other, and these
are moved once, with the lines of an invoice going to the same task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws, title_case
from tillroll.schemas import NON_PRODUCT_CODES

# Reject reasons, in the order the rules are applied.
REASONS = ["cancellation", "missing_customer", "bad_quantity", "bad_price", "non_product", "duplicate"]
ROW_RULES = REASONS[:5]

# Columns that identify a repeated line.
DUPLICATE_KEY = ["invoice_no", "stock_code", "quantity", "unit_price", "invoice_date"]

# Columns tidied on kept lines; invoice_no is left as stored.
STRIPPED_COLUMNS = ["customer_id", "stock_code", "country", "description"]


def is_cancellation(invoice_no: str = "invoice_no") -> Column:
    """Invoice number starts with upper-case C; null means no."""
    return F.coalesce(F.col(invoice_no).startswith("C"), F.lit(False))


def is_missing_customer(customer_id: str = "customer_id") -> Column:
    return F.col(customer_id).isNull()


def is_bad_quantity(quantity: str = "quantity") -> Column:
    """Zero or negative quantity; a null quantity passes."""
    return F.coalesce(F.col(quantity) <= 0, F.lit(False))


def is_bad_price(price: str = "unit_price") -> Column:
    """Zero or negative price; a null price passes (NaN is null after the scan)."""
    return F.coalesce(F.col(price) <= 0, F.lit(False))


def is_non_product(stock_code: str = "stock_code", codes: Sequence[str] = NON_PRODUCT_CODES) -> Column:
    """Exact, untrimmed match of an administrative code; a null code passes."""
    return F.coalesce(F.col(stock_code).isin(list(codes)), F.lit(False))


RULES = {
    "cancellation": is_cancellation,
    "missing_customer": is_missing_customer,
    "bad_quantity": is_bad_quantity,
    "bad_price": is_bad_price,
    "non_product": is_non_product,
}


# The same rules as conditions for keeping a line, written as "null or passes"
# so that Parquet can evaluate them against row-group statistics.
KEEPS = {
    "cancellation": lambda: F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith("C"),
    "missing_customer": lambda: F.col("customer_id").isNotNull(),
    "bad_quantity": lambda: F.col("quantity").isNull() | (F.col("quantity") > 0),
    "bad_price": lambda: F.col("unit_price").isNull() | (F.col("unit_price") > 0),
    "non_product": lambda: F.col("stock_code").isNull() | ~F.col("stock_code").isin(list(NON_PRODUCT_CODES)),
}


def drop_rule(df: DataFrame, rule: str) -> DataFrame:
    """Apply one rule alone: keep every line it does not reject."""
    return df.where(KEEPS[rule]())


def row_reason() -> Column:
    """The first of the five row rules a line fails, or null."""
    expr = None
    for name in ROW_RULES:
        cond = RULES[name]()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def passes_row_rules() -> Column:
    cond = KEEPS[ROW_RULES[0]]()
    for name in ROW_RULES[1:]:
        cond = cond & KEEPS[name]()
    return cond


def mark_repeats(df: DataFrame, among: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Add ``_repeat``: an earlier line of ``among``, in (sheet_no, row_no) order, has the same key; nulls equal.

    ``among`` holds the lines of ``df`` that can repeat others, and maybe more. Only the keys of lines that do have repeats, and the position of the first one, meet the lines again.
    """
    position = F.struct("sheet_no", "row_no")
    firsts = (
        among.groupBy(*[F.col(c).alias(f"_{c}") for c in key])
        .agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > 1)
        .drop("_lines")
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    later = F.coalesce(position > F.col("_first"), F.lit(False))
    return df.join(firsts, same, "left").select(*df.columns, later.alias("_repeat"))


def first_of_repeats(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Keep the line first in (sheet_no, row_no) order of each repeat group; nulls equal.

    Spark drops later copies within each task before lines are moved, so a very frequent line does not fill one task.
    """
    place = F.rank().over(Window.partitionBy(*key).orderBy("sheet_no", "row_no"))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def tidy_text(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Strip outer whitespace from ids, code, country and description; title-case the description.

    With ``where``, other lines stay as they are.
    """
    cols = {c: strip_ws(c) for c in STRIPPED_COLUMNS}
    cols["description"] = title_case(strip_ws("description"))
    if where is not None:
        cols = {c: F.when(where, tidy).otherwise(F.col(c)) for c, tidy in cols.items()}
    return df.withColumns(cols)


def kept_lines(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Lines that pass every rule, text tidied; all input columns kept.

    Lines that differ in a column of ``within`` do not repeat each other."""
    survivors = raw.where(passes_row_rules())
    return tidy_text(first_of_repeats(survivors, [*within, *DUPLICATE_KEY]))


def deal_by_invoice(lines: DataFrame) -> DataFrame:
    """Move the lines of an invoice to the same task, which keeps files and later groupings by invoice small.

    Lines without an invoice are dealt by product and quantity. Equal lines share the added column ``_dealt``.
    """
    dealt = F.when(F.col("invoice_no").isNull(), F.xxhash64("stock_code", "quantity")).otherwise(F.xxhash64("invoice_no"))
    return lines.withColumn("_dealt", dealt).repartition("_dealt")


def tag_lines(raw: DataFrame) -> DataFrame:
    """Every line, unchanged, with its ``reject_reason``; null for the lines that cleaning keeps.

    Lines that pass the row rules come out together with those of the same invoice.
    """
    judged = raw.withColumn("reject_reason", row_reason())
    passing = deal_by_invoice(judged.where(F.col("reject_reason").isNull()))
    place = F.rank().over(Window.partitionBy("_dealt", *DUPLICATE_KEY).orderBy("sheet_no", "row_no"))
    passing = passing.withColumn("reject_reason", F.when(place > 1, F.lit("duplicate"))).drop("_dealt")
    return judged.where(F.col("reject_reason").isNotNull()).unionByName(passing)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line cleaning removes, unchanged, with ``reject_reason``."""
    return tag_lines(raw).where(F.col("reject_reason").isNotNull())


def clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (kept, rejected); kept plus rejected is exactly the input."""
    return kept_lines(raw), rejected_lines(raw)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows in, rows removed by each rule, rows kept, and the share removed.

    One pass tags every line with its row-rule reason and counts survivors and
    distinct repeat keys among them, so no row set is materialized twice.
    """
    tagged = raw.withColumn("_reason", row_reason())
    survivor_key = F.when(F.col("_reason").isNull(), F.struct(*DUPLICATE_KEY))
    totals = tagged.agg(
        F.count(F.lit(1)).alias("input"),
        *[F.count_if(F.col("_reason") == r).alias(r) for r in ROW_RULES],
        F.count_if(F.col("_reason").isNull()).alias("_survivors"),
        F.count_distinct(survivor_key).alias("kept"),
    ).withColumn("duplicate", F.col("_survivors") - F.col("kept"))
    steps = ["input"] + REASONS + ["kept"]
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_order"), F.col(s).cast("bigint").alias("rows"))
                      for i, s in enumerate(steps)])
        ).alias("s"),
        F.col("input"),
        F.col("kept"),
    )
    pct = F.when(F.col("input") > 0, F.round((F.col("input") - F.col("kept")) * 100.0 / F.col("input"), 1))
    return stacked.select(
        F.col("s.step").alias("step"),
        F.col("s.step_order").cast("int").alias("step_order"),
        F.col("s.rows").alias("rows"),
        F.when(F.col("s.step") == "kept", pct).cast("double").alias("pct_removed"),
    )


def distinct_titles(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw description and its title-cased form."""
    d = raw.select(F.col("description").alias("original")).where(F.col("original").isNotNull()).distinct()
    return d.withColumn("titled", title_case(strip_ws("original")))


def strip_text(raw: DataFrame) -> DataFrame:
    """Every raw line with customer id, stock code, country and description stripped."""
    return raw.withColumns({c: strip_ws(c) for c in STRIPPED_COLUMNS}).select(*raw.columns)

