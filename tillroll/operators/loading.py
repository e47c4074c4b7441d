"""Incremental loads of the four warehouse tables: new rows, ids and violations.

Stored rows are never updated: a candidate is new only when its key is not stored
(anti joins). New orders and lines get dense ids after the stored maximum. Every
new row carries the first violation that would make the database reject it; a
load writes nothing when any row has one.

``within`` names columns that split the rows into loads judged independently, each
against the stored tables alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import cents, line_total, try_decimal
from tillroll.functions.time import as_utc
from tillroll.operators.keys import assign_dense_ids, max_or_zero
from tillroll.operators.normalize import normalize
from tillroll.schemas import TEXT_LIMITS
from tillroll.session import new_run_dir, saved


def _too_long(table: str, *cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.length(c) > TEXT_LIMITS[table][c], F.lit(False))
    return cond


def stored_keys_in(stored: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    """The stored rows whose key occurs in the batch.

    Loads compare a batch with stored tables that keep growing; restricting the
    stored side first (a semi join, which Spark broadcasts when the batch's key
    set is under its size threshold and runs as a shuffle join otherwise) keeps
    the cost of a load in proportion to the batch rather than to the store.
    """
    return stored.join(batch.select(*cols).distinct(), cols, "left_semi")


def _first_violation(*pairs: tuple[Column, str]) -> Column:
    expr = None
    for cond, name in pairs:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# -- customers -------------------------------------------------------------------

def new_customers(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Built customers whose id is not stored, with a violation column."""
    stored_ids = stored_keys_in(stored.select("customer_id"), built, ["customer_id"])
    new = built.join(stored_ids, "customer_id", "left_anti")
    return new.withColumn("violation", _first_violation((_too_long("customers", "customer_id", "country"), "too_long")))


# -- products --------------------------------------------------------------------

def new_products(built: DataFrame, stored: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Built products whose code is not stored; price rounded to cents, active."""
    new = built.join(stored_keys_in(stored.select("stock_code"), built, ["stock_code"]), "stock_code", "left_anti")
    fits = try_decimal("unit_price", 10, 2)
    return new.select(
        *within,
        "stock_code",
        "description",
        fits.alias("unit_price"),
        F.lit(True).alias("is_active"),
        _first_violation(
            (F.col("description").isNull(), "description_null"),
            (_too_long("products", "stock_code"), "too_long"),
            (F.col("unit_price").isNotNull() & fits.isNull(), "price_overflow"),
        ).alias("violation"),
    )


# -- orders ----------------------------------------------------------------------

def new_orders(built_orders: DataFrame, stored_orders: DataFrame, built_customers: DataFrame,
               stored_customers: DataFrame, with_ids: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """Built orders whose invoice is not stored, with dense ids in invoice order.

    Ids continue after the largest stored order id, ranked by invoice number in
    binary string order. Without ``with_ids`` each new order gets a provisional
    negative id derived from its invoice number instead: stored ids are positive,
    so lines of new orders still never match stored lines, and counts of new rows
    come out exact without the numbering pass.
    """
    stored_invoices = stored_keys_in(stored_orders.select("invoice_no"), built_orders, ["invoice_no"])
    new = built_orders.join(stored_invoices, "invoice_no", "left_anti")
    known = stored_customers.select("customer_id").unionByName(built_customers.select("customer_id")).distinct()
    flagged = new.join(known.withColumn("_known", F.lit(True)), "customer_id", "left")
    if with_ids:
        numbered = assign_dense_ids(flagged, ["invoice_no"], "order_id", max_or_zero(stored_orders, "order_id"))
    else:
        provisional = F.lit(-1) - F.xxhash64("invoice_no").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
        numbered = flagged.withColumn("order_id", provisional)
    return numbered.select(
        *within,
        "order_id",
        "invoice_no",
        "customer_id",
        as_utc("invoice_date").alias("invoice_date"),
        "country",
        _first_violation(
            (F.col("invoice_date").isNull(), "not_null"),
            (_too_long("orders", "invoice_no", "country"), "too_long"),
            (F.col("customer_id").isNotNull() & F.col("_known").isNull(), "foreign_key"),
        ).alias("violation"),
    )


def invoice_map(stored_orders: DataFrame, new_order_rows: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Invoice number to order id over stored and new orders; smallest id wins.

    With ``wanted`` (rows with an ``invoice_no`` column) only those invoices are mapped.
    """
    stored = stored_orders.select("invoice_no", "order_id")
    if wanted is not None:
        stored = stored_keys_in(stored, wanted, ["invoice_no"])
    both = stored.unionByName(new_order_rows.select("invoice_no", "order_id"))
    return both.groupBy("invoice_no").agg(F.min("order_id").alias("order_id"))


def resolve_order_ids(items: DataFrame, imap: DataFrame) -> DataFrame:
    """Attach the order id of each line's invoice (null when absent or unknown)."""
    return items.join(imap, "invoice_no", "left")


def orphan_items(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("order_id").isNull())


# -- order items -----------------------------------------------------------------

ITEM_GROUP = ["order_id", "stock_code", "quantity", "unit_price"]


def skip_replays(cand: DataFrame, stored_items: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop candidates that replay stored lines.

    Candidates equal in (order, code, quantity, rounded price), nulls equal, are
    numbered 1, 2, ... in source order; the k-th is a replay when the store holds
    at least k such lines. New orders have ids outside the range of those that stored lines
    belong to, so their lines can't be replays: they pass straight through and are not moved.
    """
    low, high = stored_items.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None:
        low, high = 0, -1
    in_range = F.coalesce(F.col("order_id").between(low, high), F.lit(False))
    rest = [c for c in cand.columns if c not in ITEM_GROUP]
    key = F.struct(*[F.col(c) for c in ITEM_GROUP]).alias("_g")
    maybe = cand.where(in_range)
    stored_n = stored_keys_in(stored_items, maybe, ["order_id"]).groupBy(key).agg(F.count(F.lit(1)).alias("_stored"))
    w = Window.partitionBy(*within, "_g").orderBy("sheet_no", "row_no")
    numbered = maybe.select(*rest, key).join(stored_n, "_g", "left").withColumn("_k", F.row_number().over(w))
    survivors = numbered.where(F.col("_k") > F.coalesce("_stored", F.lit(0))).select(*rest, "_g.*")
    return cand.where(~in_range).unionByName(survivors)


def stored_total() -> Column:
    """Quantity times the rounded price as stored; null where it doesn't fit."""
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).try_cast("decimal(12,2)")


def new_order_items(resolved: DataFrame, stored_items: DataFrame, built_products: DataFrame,
                    stored_products: DataFrame, replay_safe: bool = True, with_ids: bool = True,
                    within: Sequence[str] = ()) -> DataFrame:
    """Lines to insert: ids after the stored maximum, cents, totals and violations."""
    cand = resolved.where(F.col("order_id").isNotNull()).withColumn("source_price", F.col("unit_price")).withColumn(
        "unit_price", try_decimal("source_price", 10, 2)
    ).drop("invoice_no")
    if replay_safe:
        cand = skip_replays(cand, stored_items, within)
    # Codes without a product are few or none, so lines need not be moved to meet them.
    known = stored_products.select("stock_code").unionByName(built_products.select("stock_code"))
    unknown = saved(resolved.select("stock_code").dropna().distinct().join(known, "stock_code", "left_anti"),
                    new_run_dir(resolved.sparkSession, "unknown-codes"))
    flagged = cand.join(unknown.withColumn("_unknown", F.lit(True)), "stock_code", "left")
    if with_ids:
        numbered = assign_dense_ids(flagged, ["sheet_no", "row_no"], "item_id", max_or_zero(stored_items, "item_id"))
    else:
        numbered = flagged.withColumn("item_id", F.lit(None).cast("bigint"))
    total = stored_total()
    return numbered.select(
        *within,
        "item_id",
        "order_id",
        "stock_code",
        "quantity",
        "unit_price",
        total.alias("line_total"),
        _first_violation(
            (F.col("quantity").isNull() | F.col("source_price").isNull(), "not_null"),
            (_too_long("order_items", "stock_code"), "too_long"),
            (F.col("_unknown").isNotNull(), "foreign_key"),
            (F.col("unit_price").isNull() | total.isNull(), "overflow"),
        ).alias("violation"),
        "row_no",
        "sheet_no",
        "source_price",
    )


def independent_violations(kept: DataFrame, stored: dict[str, DataFrame], within: Sequence[str]) -> DataFrame:
    """The new rows that would stop a load, where each value of ``within`` is loaded alone.

    All loads are judged in the same joins and aggregates. Returns ``within``, table_name, row_key and violation.
    """
    built = normalize(kept, within)
    customers = new_customers(built["customers"], stored["customers"])
    products = new_products(built["products"], stored["products"], within)
    orders = new_orders(built["orders"], stored["orders"], built["customers"], stored["customers"], with_ids=False, within=within)
    resolved = resolve_order_ids(built["order_items"], invoice_map(stored["orders"], orders, built["order_items"]))
    items = new_order_items(resolved, stored["order_items"], built["products"], stored["products"], with_ids=False, within=within)
    position = F.concat_ws("/", "sheet_no", "row_no")
    tables = [("customers", customers, F.col("customer_id")), ("products", products, F.col("stock_code")),
              ("orders", orders, F.col("invoice_no")), ("order_items", items, position)]
    rows = [t.where("violation is not null").select(*within, F.lit(name).alias("table_name"), key.alias("row_key"), "violation")
            for name, t, key in tables]
    return reduce(DataFrame.unionByName, rows)


def item_line_totals(items: DataFrame) -> DataFrame:
    """Per built line: unit price rounded to cents and quantity times it."""
    return items.select(
        "row_no",
        cents("unit_price").alias("unit_price"),
        line_total("quantity", cents("unit_price")).alias("line_total"),
    )


def apply_defaults(df: DataFrame, load_ts, table: str) -> DataFrame:
    """Stored defaults of new rows: creation time and, for products, the active flag."""
    ts = F.lit(load_ts).cast("timestamp")
    cols = {"created_at": ts}
    if table == "products":
        cols["is_active"] = F.lit(True)
    return df.withColumns(cols)
