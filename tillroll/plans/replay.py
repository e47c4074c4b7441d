"""Daily incremental loading, computed for all arrival days at once.

Loading day after day, each day's lines are cleaned and normalized on their own
and loaded against the state the earlier days left: a row is inserted on the
first day it is new and that day's load of its table succeeds, and stored rows
never change. Running one Spark job per day would spend the whole time on job
overhead, so the days are evaluated together with the same outcome:

* each table's candidates are built per (key, day) in one grouped aggregate;
* a row's insertion day is the first of its days on which the table's load did
  not fail, so its values come from that day's lines;
* a day's load fails when a row new on that day has a violation. Failures only
  delay insertions, which can only add failures later, so the failing days are
  found by a short fixpoint over a small set of dates;
* replayed order lines are skipped by numbering equal lines of each day: the k-th
  is inserted on the first successful day that has a k-th one, and the store counts
  as a day before all others;
* surrogate ids follow (insertion day, invoice) and (day, source position).

A day whose customers fail loads nothing else; likewise products for orders and
orders for lines, as in the one-day-at-a-time job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_total, try_decimal
from tillroll.functions.ordering import first_non_null, latest_non_null
from tillroll.functions.time import as_utc
from tillroll.operators.cleaning import DUPLICATE_KEY, deal_by_invoice, passes_row_rules, tidy_text
from tillroll.operators.keys import assign_dense_ids, max_or_zero
from tillroll.operators.loading import ITEM_GROUP, stored_total
from tillroll.schemas import TEXT_LIMITS
from tillroll.session import saved
from tillroll.sources.warehouse import Warehouse

DAY = "batch_day"

# Stored order lines take part as those of a day before all others.
STORED_DAY = dt.date(1600, 1, 1)


def _too_long(table: str, *cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.length(c) > TEXT_LIMITS[table][c], F.lit(False))
    return cond


def daily_kept_lines(lines: DataFrame) -> DataFrame:
    """Kept lines of each day's batch: row rules, repeats within the day, tidied text."""
    survivors = deal_by_invoice(lines.where(passes_row_rules()))
    w = Window.partitionBy("_dealt", DAY, *DUPLICATE_KEY).orderBy("sheet_no", "row_no")
    firsts = survivors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_dealt")
    return tidy_text(firsts)


def _days_not_in(days: set) -> Column:
    return ~F.col(DAY).isin(sorted(days)) if days else F.lit(True)


def _failing_days(rows: DataFrame, key: list[str], path: str) -> set:
    """Days on which a row with a ``_bad`` flag is new.

    ``rows`` hold the candidates not stored before the run, one per (key, day),
    restricted to days on which this table is attempted. Only keys with a flagged row
    can make a day fail, so only their rows, written to ``path``, are read again and again.
    """
    suspects = saved(rows.join(rows.where("_bad").select(*key).distinct(), key, "left_semi").select(*key, DAY, "_bad"), path)
    failing: set = set()
    while True:
        ins = suspects.where(_days_not_in(failing)).groupBy(*key).agg(F.min(DAY).alias("_ins"))
        new_fail = suspects.join(ins, key, "left").where(
            F.col("_bad") & (F.col("_ins").isNull() | (F.col(DAY) <= F.col("_ins")))
        ).select(DAY).distinct().collect()
        grown = failing | {r[0] for r in new_fail}
        if grown == failing:
            return failing
        failing = grown


def _inserted(rows: DataFrame, key: list[str], failing: set) -> DataFrame:
    """The row of each key on the first of its days that did not fail."""
    first = F.min(F.when(_days_not_in(failing), F.col(DAY))).over(Window.partitionBy(*key))
    return rows.withColumn("_ins", first).where(F.col(DAY) == F.col("_ins")).drop("_ins")


@dataclass
class ReplayResult:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    failed_days: dict


def replay(lines: DataFrame, wh: Warehouse, load_ts: str) -> ReplayResult:
    """New rows of every table after loading each ``batch_day`` in order.

    Intermediates that the fixpoints read repeatedly are written once under the
    warehouse's work folder.
    """
    work = f"{wh.root}/_work/replay-{uuid.uuid4().hex[:12]}"
    kept = saved(daily_kept_lines(lines), f"{work}/kept")
    stored = {t: wh.read(t) for t in ["customers", "products", "orders", "order_items"]}
    ts = F.lit(load_ts).cast("timestamp")

    # customers
    c_rows = kept.groupBy("customer_id", DAY).agg(
        first_non_null("country").alias("country"), F.to_date(F.min("invoice_date")).alias("first_purchase"))
    c_rows = saved(c_rows, f"{work}/customer_rows")
    c_new = c_rows.join(stored["customers"].select("customer_id"), "customer_id", "left_anti").withColumn(
        "_bad", _too_long("customers", "customer_id", "country"))
    c_fail = _failing_days(c_new, ["customer_id"], f"{work}/customer_suspects")
    customers = _inserted(c_new, ["customer_id"], c_fail).select(
        "customer_id", "country", "first_purchase", ts.alias("created_at"), F.col(DAY).alias("first_batch_date"))

    # products, on days whose customers loaded
    p_rows = kept.where(F.col("stock_code").isNotNull()).groupBy("stock_code", DAY).agg(
        latest_non_null("description", "invoice_date").alias("description"),
        F.median("unit_price").alias("_median"))
    p_new = p_rows.join(stored["products"].select("stock_code"), "stock_code", "left_anti").where(
        _days_not_in(c_fail)).withColumn("unit_price", try_decimal("_median", 10, 2)).withColumn(
        "_bad", F.col("description").isNull() | _too_long("products", "stock_code")
        | (F.col("_median").isNotNull() & F.col("unit_price").isNull()))
    p_new = saved(p_new, f"{work}/product_rows")
    p_fail = _failing_days(p_new, ["stock_code"], f"{work}/product_suspects")
    products = _inserted(p_new, ["stock_code"], p_fail).select(
        "stock_code", "description", "unit_price", F.lit(True).alias("is_active"), ts.alias("created_at"),
        F.col(DAY).alias("first_batch_date"))

    # orders, on days whose customers and products loaded
    blocked_o = c_fail | p_fail
    o_rows = kept.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no", DAY).agg(
        first_non_null("customer_id").alias("customer_id"), first_non_null("invoice_date").alias("invoice_date"),
        first_non_null("country").alias("country"))
    known = c_rows.select("customer_id", DAY).withColumn("_known_today", F.lit(True))
    o_new = o_rows.join(stored["orders"].select("invoice_no"), "invoice_no", "left_anti").where(
        _days_not_in(blocked_o)).join(known, ["customer_id", DAY], "left").join(
        stored["customers"].select("customer_id").withColumn("_known_stored", F.lit(True)), "customer_id", "left")
    o_new = saved(o_new.withColumn(
        "_bad", F.col("invoice_date").isNull() | _too_long("orders", "invoice_no", "country")
        | (F.col("customer_id").isNotNull() & F.col("_known_today").isNull() & F.col("_known_stored").isNull())),
        f"{work}/order_rows")
    o_fail = _failing_days(o_new, ["invoice_no"], f"{work}/order_suspects")
    o_base = max_or_zero(stored["orders"], "order_id")
    orders = assign_dense_ids(_inserted(o_new, ["invoice_no"], o_fail), [DAY, "invoice_no"], "order_id", o_base).select(
        "order_id", "invoice_no", "customer_id", as_utc("invoice_date").alias("invoice_date"), "country",
        ts.alias("created_at"), F.col(DAY).alias("first_batch_date"))

    # order lines, on days whose orders loaded
    blocked_i = blocked_o | o_fail
    imap = stored["orders"].select("invoice_no", "order_id").unionByName(orders.select("invoice_no", "order_id")) \
        .groupBy("invoice_no").agg(F.min("order_id").alias("order_id"))
    cand = kept.where(F.col("invoice_no").isNotNull() & _days_not_in(blocked_i)).join(imap, "invoice_no", "inner") \
        .select(DAY, "sheet_no", "row_no", "order_id", "stock_code", "quantity", try_decimal("unit_price", 10, 2).alias("unit_price"))
    before = stored["order_items"].select(
        F.lit(STORED_DAY).alias(DAY), F.lit(None).cast("int").alias("sheet_no"), F.lit(None).cast("bigint").alias("row_no"), *ITEM_GROUP)
    known_codes = stored["products"].select("stock_code").unionByName(p_rows.select("stock_code"))
    unknown = saved(kept.select("stock_code").dropna().distinct().join(known_codes, "stock_code", "left_anti"), f"{work}/unknown_codes")
    # Whether a line is faulty follows from the columns in which replayed lines are equal: all of them are, or none.
    faulty = (F.col("quantity").isNull() | _too_long("order_items", "stock_code") | F.col("_unknown").isNotNull()
              | F.col("unit_price").isNull() | stored_total().isNull())
    cand = saved(cand.unionByName(before).join(unknown.withColumn("_unknown", F.lit(True)), "stock_code", "left")
                 .withColumn("_faulty", faulty).drop("_unknown"), f"{work}/line_candidates")
    # The k-th of a day's equal lines is new unless an earlier day that loaded, or the store, has a k-th one too.
    nth = F.row_number().over(Window.partitionBy(*ITEM_GROUP, DAY).orderBy("sheet_no", "row_no"))
    suspects = cand.where("_faulty").withColumn("_k", nth).select(
        F.struct(*ITEM_GROUP, "_k").alias("_line"), DAY, (F.col(DAY) > F.lit(STORED_DAY)).alias("_bad"))
    i_fail = _failing_days(suspects, ["_line"], f"{work}/line_suspects")
    chosen = _inserted(cand.repartition("order_id").withColumn("_k", nth), [*ITEM_GROUP, "_k"], i_fail).where(
        F.col(DAY) > F.lit(STORED_DAY))
    i_base = max_or_zero(stored["order_items"], "item_id")
    items = assign_dense_ids(chosen, [DAY, "sheet_no", "row_no"], "item_id", i_base).select(
        "item_id", "order_id", "stock_code", "quantity", "unit_price",
        line_total("quantity", "unit_price").alias("line_total"), F.col(DAY).alias("first_batch_date"))
    failed = {"customers": c_fail, "products": p_fail, "orders": o_fail, "order_items": i_fail}
    return ReplayResult(customers, products, orders, items, failed)


def load_replay(result: ReplayResult, wh: Warehouse) -> dict:
    """Append every table's inserted rows, customers first; returns rows written per table."""
    written = {}
    for name in ["customers", "products", "orders", "order_items"]:
        written[name] = wh.append(getattr(result, name), name)
    return written


def batch_lines(typed: DataFrame) -> DataFrame:
    """Raw lines with their batch: the calendar date their export file arrived."""
    return typed.withColumn(DAY, F.to_date("received_at"))

