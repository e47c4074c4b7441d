"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``invoice_lines`` (raw export lines) and the stored warehouse
tables ``loaded_customers``, ``loaded_products``, ``loaded_orders`` and
``loaded_order_items``, one Parquet dataset each. Every job returns a DataFrame;
jobs that write tables do so under a fresh folder in the shared scratch folder
(``spark.checkpoint.dir``) and return what they wrote or a summary of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, loading, normalize, profiling, quality
from tillroll.operators.keys import max_or_zero
from tillroll.plans import ingest as ingest_plan
from tillroll.schemas import LOAD_ORDER, RAW_COLUMNS
from tillroll.session import new_run_dir, pin_utc, saved
from tillroll.sources import raw as raw_source
from tillroll.sources.warehouse import Warehouse, order_key_scan, stored_warehouse

LOAD_TS = ingest_plan.DEFAULT_LOAD_TS


# -- inputs ----------------------------------------------------------------------

def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with the declared types (NaN prices as null)."""
    pin_utc(spark)
    return raw_source.typed_scan(spark, _path(data_dir, "invoice_lines"))


def raw_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw columns exactly as stored (NaN prices kept), after the column check."""
    return validate_columns(spark, data_dir).select(*RAW_COLUMNS)


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse tables before a load."""
    pin_utc(spark)
    return {t: spark.read.parquet(_path(data_dir, f"loaded_{t}")) for t in LOAD_ORDER}


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines of the cleaning, text tidied (planned, not written)."""
    return cleaning.kept_lines(raw_lines(spark, data_dir))


# -- scans -----------------------------------------------------------------------

def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with declared types; identifiers as text, NaN prices as null."""
    return raw_lines(spark, data_dir)


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines unchanged with all their columns, after failing fast if a required one is missing."""
    pin_utc(spark)
    return raw_source.read_raw(spark, _path(data_dir, "invoice_lines"))


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sheets combined by column name, each line once with its sheet and row."""
    return raw_source.union_sheets([raw_as_stored(spark, data_dir)])  # all sheets are in one table: one scan


def order_key_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice number to order id for every stored order."""
    return order_key_scan(stored_tables(spark, data_dir)["orders"])


# -- single cleaning rules -------------------------------------------------------

def _drop(rule: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        lines = raw_lines if rule == "bad_price" else raw_as_stored
        return cleaning.drop_rule(lines(spark, data_dir), rule)

    job.__name__ = f"drop_{rule}"
    job.__doc__ = f"Raw lines with the '{rule}' rule applied alone."
    return job


drop_cancellations = _drop("cancellation")
drop_missing_customer = _drop("missing_customer")
drop_nonpositive_quantity = _drop("bad_quantity")
drop_nonpositive_price = _drop("bad_price")
drop_non_product_codes = _drop("non_product")


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line in source order of each repeat group, applied alone to raw lines."""
    return cleaning.first_of_repeats(raw_lines(spark, data_dir))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with ids, code, country and description stripped of outer whitespace."""
    return cleaning.strip_text(raw_as_stored(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw description with its title-cased form."""
    return cleaning.distinct_titles(raw_lines(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines; kept and rejected lines (with reason) are both written."""
    out = new_run_dir(spark, "clean")
    prep = ingest_plan.prepare(raw_as_stored(spark, data_dir), out)
    return prep.kept


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line, unchanged, with its first failed rule; written to its own table."""
    out = new_run_dir(spark, "quarantine")
    cleaning.rejected_lines(raw_lines(spark, data_dir)).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed per rule, kept, and the share removed."""
    return cleaning.cleaning_audit(raw_lines(spark, data_dir))


# -- normalized tables -----------------------------------------------------------

def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer of the kept lines: first country, first purchase date."""
    return normalize.build_customers(kept_lines(spark, data_dir))


def first_purchase_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each real customer, country and first purchase date from the raw lines."""
    return normalize.build_customers(kept_lines(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of the kept lines: latest description, median line price."""
    return normalize.build_products(kept_lines(spark, data_dir))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice of the kept lines: first customer, time and country in source order."""
    return normalize.build_orders(kept_lines(spark, data_dir))


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept line: invoice, stock code, quantity and unrounded price."""
    return normalize.build_order_items(kept_lines(spark, data_dir))


def normalize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four normalized tables from one cleaned input; row count per table."""
    out = new_run_dir(spark, "normalize")
    prep = ingest_plan.prepare(raw_as_stored(spark, data_dir), f"{out}/_work")
    rows = []
    for name in LOAD_ORDER:
        prep.built[name].write.parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- profiles --------------------------------------------------------------------

def profile_raw_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, row, filled and null counts, and the range of quantity and price.

    The preview rows and first distinct values come from the same read: the scan
    is kept in memory (spilling to disk) while the three reports are written.
    """
    from pyspark import StorageLevel

    out = new_run_dir(spark, "profile")
    raw = raw_as_stored(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profiling.profile(raw).write.parquet(f"{out}/profile")
        profiling.preview_rows(raw).write.parquet(f"{out}/preview")
        profiling.sample_distinct(raw).write.parquet(f"{out}/sample_distinct")
    finally:
        raw.unpersist()
    return spark.read.parquet(f"{out}/profile")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: position, type and filled count, with the row count."""
    return profiling.profile_columns(raw_as_stored(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: the number of missing values (NaN prices count)."""
    return profiling.profile_nulls(raw_as_stored(spark, data_dir))


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest raw quantity and price."""
    return profiling.profile_ranges(raw_as_stored(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten raw lines in source order."""
    return profiling.preview_rows(raw_as_stored(spark, data_dir))


def sample_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 distinct invoice numbers and stock codes by first appearance."""
    return profiling.sample_distinct(raw_as_stored(spark, data_dir))


def approx_distinct_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per raw column."""
    return profiling.approx_distinct_by_column(raw_as_stored(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per country over kept lines (HyperLogLog++)."""
    return profiling.approx_distinct_per_group(kept_lines(spark, data_dir), "country", "customer_id",
                                               "approx_customers")


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median line price per product with a bounded-memory sketch."""
    kept = kept_lines(spark, data_dir).where(F.col("unit_price").isNotNull())
    return kept.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("unit_price", 0.5, 1000).alias("approx_median"),
    )


# -- loads -----------------------------------------------------------------------

def pending_loads(spark: SparkSession, data_dir: str, *tables: str, replay_safe: bool = True,
                  with_ids: bool = True) -> dict[str, DataFrame]:
    """New rows of the named tables (with violations) against the stored tables; nothing loaded.

    The cleaned lines are written once to a run folder, since every table and
    check reads them. Without ``with_ids`` new orders and lines carry no final
    ids (provisional order ids only), for counts that do not need them. New rows are
    written once too, by the numbering or else here, since checks read them several times.
    """
    out = new_run_dir(spark, "pending")
    stored = stored_tables(spark, data_dir)
    prep = ingest_plan.prepare(raw_as_stored(spark, data_dir), out)
    built = prep.built
    new = {"_kept": prep.kept, "_built": built, "_stored": stored}
    if "customers" in tables:
        new["customers"] = saved(loading.new_customers(built["customers"], stored["customers"]), f"{out}/customers")
    if "products" in tables:
        new["products"] = saved(loading.new_products(built["products"], stored["products"]), f"{out}/products")
    orders = loading.new_orders(built["orders"], stored["orders"], built["customers"], stored["customers"],
                                with_ids=with_ids)
    new["orders"] = orders if with_ids else saved(orders, f"{out}/orders")
    imap = loading.invoice_map(stored["orders"], new["orders"], built["order_items"])
    new["_resolved"] = loading.resolve_order_ids(built["order_items"], imap)
    if "order_items" in tables:
        items = loading.new_order_items(new["_resolved"], stored["order_items"], built["products"], stored["products"],
                                        replay_safe, with_ids=with_ids)
        new["order_items"] = items if with_ids else saved(items, f"{out}/order_items")
    return new


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers with violations; appended to the stored customers when clean."""
    wh = stored_warehouse(spark, new_run_dir(spark, "load-customers"), data_dir)
    built = normalize.build_customers(kept_lines(spark, data_dir))
    res, staged = ingest_plan.load_table(wh, "customers", loading.new_customers(built, wh.read("customers")),
                                    0, LOAD_TS)
    return staged.select("customer_id", "country", "first_purchase", "violation")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products with rounded price and violations; appended when clean."""
    wh = stored_warehouse(spark, new_run_dir(spark, "load-products"), data_dir)
    built = normalize.build_products(kept_lines(spark, data_dir))
    res, staged = ingest_plan.load_table(wh, "products", loading.new_products(built, wh.read("products")), 0, LOAD_TS)
    return staged.select("stock_code", "description", "unit_price", "is_active", "violation")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders with their ids and violations; appended when clean.

    The map of every stored and new invoice number to its order id is written
    beside the warehouse for the order-line load.
    """
    root = new_run_dir(spark, "load-orders")
    wh = stored_warehouse(spark, root, data_dir)
    built = normalize.normalize(kept_lines(spark, data_dir))
    stored_orders = wh.read("orders")
    new = loading.new_orders(built["orders"], stored_orders, built["customers"], wh.read("customers"))
    res, staged = ingest_plan.load_table(wh, "orders", new, 0, LOAD_TS)
    loading.invoice_map(stored_orders, staged).write.parquet(f"{root}/_work/invoice_map")
    return staged.select("order_id", "invoice_no", "customer_id", "invoice_date", "country", "violation")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """New order lines (replays skipped) with ids, totals and violations; appended when clean."""
    wh = stored_warehouse(spark, new_run_dir(spark, "load-items"), data_dir)
    p = pending_loads(spark, data_dir, "order_items")
    res, staged = ingest_plan.load_table(wh, "order_items", p["order_items"], 0, LOAD_TS)
    return staged.select("item_id", "order_id", "stock_code", "quantity", "unit_price", "line_total", "violation")


def resolve_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each built line with the order id of its invoice (null when none)."""
    p = pending_loads(spark, data_dir)
    return p["_resolved"].select("row_no", "order_id", "stock_code", "quantity", "unit_price")


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines with no order; their number is logged as a warning."""
    p = pending_loads(spark, data_dir, with_ids=False)
    orphans = saved(loading.orphan_items(p["_resolved"]).select(
        "row_no", "sheet_no", "invoice_no", "stock_code", "quantity", "unit_price"), new_run_dir(spark, "orphans"))
    n = orphans.count()
    if n:
        ingest_plan.log.warning("%d cleaned lines have no order and are not loaded", n)
    return orphans


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per built line: price rounded to cents and quantity times it."""
    return loading.item_line_totals(normalize.build_order_items(kept_lines(spark, data_dir)))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products with the load time and the active flag."""
    stored = stored_tables(spark, data_dir)
    built = normalize.build_products(kept_lines(spark, data_dir))
    new = loading.new_products(built, stored["products"])
    return loading.apply_defaults(new, LOAD_TS, "products").select("stock_code", "is_active", "created_at")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared, new and skipped rows per table, independent of the write outcome."""
    p = pending_loads(spark, data_dir, *LOAD_ORDER, with_ids=False)
    prepared = ingest_plan.prepared_rows(p["_kept"])
    new = reduce(DataFrame.unionAll, [p[t].select(F.lit(t).alias("t")) for t in LOAD_ORDER]).groupBy("t").count()
    n_new = dict(new.collect())
    rows = [(t, prepared[t], n_new.get(t, 0), prepared[t] - n_new.get(t, 0)) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, prepared bigint, new_rows bigint, skipped bigint")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids given to new orders (invoice order) and new lines (source order)."""
    p = pending_loads(spark, data_dir, "order_items")
    o = p["orders"].select(F.lit("orders").alias("table_name"), F.col("invoice_no").alias("source_key"),
                           F.col("order_id").alias("new_id"))
    i = p["order_items"].select(F.lit("order_items").alias("table_name"),
                                F.col("row_no").cast("string").alias("source_key"), F.col("item_id").alias("new_id"))
    return o.unionByName(i)


def _row_keys():
    return {
        "customers": F.col("customer_id"),
        "products": F.col("stock_code"),
        "orders": F.col("invoice_no"),
        "order_items": F.col("row_no").cast("string"),
    }


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of new rows that would not fit their declared type."""
    p = pending_loads(spark, data_dir, *LOAD_ORDER, with_ids=False)
    stored = p["_stored"]
    built = p["_built"]
    new = dict(p)
    new["products"] = built["products"].join(stored["products"].select("stock_code"), "stock_code", "left_anti")
    return quality.conform_types(new, _row_keys())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows missing a required value."""
    p = pending_loads(spark, data_dir, *LOAD_ORDER, with_ids=False)
    new = dict(p)
    new["order_items"] = p["order_items"].withColumn("unit_price", F.col("source_price"))
    return quality.check_not_null(new, _row_keys())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that would repeat over stored and new rows."""
    p = pending_loads(spark, data_dir, *LOAD_ORDER)
    return quality.check_unique(p["_stored"], p)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling references over stored and new rows."""
    p = pending_loads(spark, data_dir, *LOAD_ORDER, with_ids=False)
    return quality.check_foreign_keys(p["_stored"], p)


def stored_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null, unique and reference checks of the stored tables."""
    return quality.stored_integrity(stored_tables(spark, data_dir))


# -- whole ingest ----------------------------------------------------------------

def ingest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean, normalize and load into a copy of the stored warehouse."""
    pin_utc(spark)
    wh = stored_warehouse(spark, new_run_dir(spark, "ingest"), data_dir)
    loads = ingest_plan.ingest(raw_as_stored(spark, data_dir), wh, LOAD_TS)
    return ingest_plan.summary_frame(spark, loads)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty all eight tables and load the four from the raw lines alone."""
    pin_utc(spark)
    wh = Warehouse(spark, new_run_dir(spark, "rebuild"))
    rows = ingest_plan.rebuild(raw_as_stored(spark, data_dir), wh, LOAD_TS)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, status string")


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an ingest after products, restart it, and compare with one clean run."""
    pin_utc(spark)
    raw = raw_as_stored(spark, data_dir)
    resumed = stored_warehouse(spark, new_run_dir(spark, "resume"), data_dir)
    ingest_plan.ingest(raw, resumed, LOAD_TS, stop_after="products")
    ingest_plan.ingest(raw, resumed, LOAD_TS)
    single = stored_warehouse(spark, new_run_dir(spark, "single"), data_dir)
    ingest_plan.ingest(raw, single, LOAD_TS)
    rows = [(t, resumed.read(t).count(), single.read(t).count()) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, stored_rows bigint, expected_rows bigint")


# -- history and marts -----------------------------------------------------------

SNAPSHOT = "2023-06-30"
TRAIN_SNAPSHOT = "2022-12-31"
BASELINE_SNAPSHOT = "2022-12-31"
HISTORY_FIRST_MONTH_END = "2022-01-31"
HISTORY_LAST_MONTH_END = "2023-11-30"
BACKFILL_CUTOFF = "2023-06-30 00:00:00"
MODEL_NAME = "churn_model"
THRESHOLD = 0.5


class MartInputs:
    """Cleaned lines, order history and dated customer orders for the mart jobs.

    With ``materialize`` the cleaned lines and the history are written once to the
    run folder and read back, so jobs that use them many times (several
    snapshots, model training) do not recompute the cleaning.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = False, label: str = "marts"):
        from tillroll.operators.features import customer_orders
        from tillroll.operators.history import order_history

        self.spark = spark
        self.stored = stored_tables(spark, data_dir)
        self.run_dir = new_run_dir(spark, label) if materialize else None
        if materialize:
            prep = ingest_plan.prepare(raw_as_stored(spark, data_dir), f"{self.run_dir}/clean")
            self.kept, self.rejected, built = prep.kept, prep.rejected, prep.built
        else:
            raw = raw_lines(spark, data_dir)
            self.kept, self.rejected = cleaning.clean(raw)
            built = normalize.normalize(self.kept)
        history = order_history(self.stored["orders"], self.stored["order_items"], built["orders"],
                                built["order_items"], self.kept)
        if materialize:
            history.write.parquet(f"{self.run_dir}/history")
            history = spark.read.parquet(f"{self.run_dir}/history")
        self.built, self.history = built, history
        self.orders = customer_orders(history)

    def snapshot(self, snapshot: str, missing_return_rate: float | None = 0.0) -> DataFrame:
        from tillroll.operators.features import snapshot_features

        return snapshot_features(self.history, self.orders, self.rejected, snapshot, missing_return_rate)

    def target(self, snapshot: str) -> DataFrame:
        from tillroll.operators.features import churn_target, rfm_features

        return churn_target(self.history, self.orders, rfm_features(self.orders, snapshot), snapshot)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines, stored and new, with rounded prices and line totals."""
    from tillroll.operators.history import HISTORY_COLUMNS

    return MartInputs(spark, data_dir).history.select(*HISTORY_COLUMNS)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice of the order history: lines, units and value."""
    from tillroll.operators.history import order_totals as totals

    return totals(MartInputs(spark, data_dir).history)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer at the current snapshot."""
    from tillroll.operators.features import rfm_features as rfm

    return rfm(MartInputs(spark, data_dir).orders, SNAPSHOT)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value and active days per customer at the current snapshot."""
    from tillroll.operators import features

    m = MartInputs(spark, data_dir)
    return features.activity_features(m.history, features.rfm_features(m.orders, SNAPSHOT), SNAPSHOT)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled invoices per customer at the current snapshot."""
    from tillroll.operators import features

    m = MartInputs(spark, data_dir)
    return features.return_rate(m.rejected, features.rfm_features(m.orders, SNAPSHOT), SNAPSHOT)


def churn_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer orders nothing in the 90 days after the training snapshot."""
    return MartInputs(spark, data_dir).target(TRAIN_SNAPSHOT)


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: features and known churn target at the training snapshot."""
    from tillroll.operators.churn import training_set

    m = MartInputs(spark, data_dir, materialize=True, label="training")
    return training_set(m.snapshot(TRAIN_SNAPSHOT), m.target(TRAIN_SNAPSHOT))


def _trained(m: MartInputs):
    from tillroll.operators.churn import train, training_set

    rows = training_set(m.snapshot(TRAIN_SNAPSHOT), m.target(TRAIN_SNAPSHOT))
    return train(rows)


def _scores(m: MartInputs) -> DataFrame:
    from tillroll.operators.churn import score

    scored = score(_trained(m), m.snapshot(SNAPSHOT), SNAPSHOT, THRESHOLD)
    scored.write.parquet(f"{m.run_dir}/scores")
    return m.spark.read.parquet(f"{m.run_dir}/scores")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability at the current snapshot from a model trained on the earlier one."""
    m = MartInputs(spark, data_dir, materialize=True, label="churn")
    return _scores(m).drop("_p")


def _parameters() -> dict:
    return {"threshold": THRESHOLD, "train_snapshot": TRAIN_SNAPSHOT, "score_snapshot": SNAPSHOT,
            "features": ["recency_days", "frequency", "monetary_value", "avg_order_value", "days_active",
                         "return_rate"], "model": "logistic_regression"}


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the scores, appended as a model run."""
    from tillroll.operators import churn

    m = MartInputs(spark, data_dir, materialize=True, label="evaluation")
    scored = _scores(m)
    metrics = churn.metrics_dict(churn.evaluation_metrics(scored, m.target(SNAPSHOT)).first())
    row = churn.run_row(spark, metrics, _parameters(), MODEL_NAME)
    wh = Warehouse(spark, f"{m.run_dir}/warehouse")
    wh.append(row, "model_runs")
    return wh.read("model_runs")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score, evaluate (with AUC), record the run and store the scored snapshot."""
    from tillroll.operators import churn

    m = MartInputs(spark, data_dir, materialize=True, label="train")
    scored = _scores(m)
    target = m.target(SNAPSHOT)
    metrics = churn.metrics_dict(churn.evaluation_metrics(scored, target).first())
    metrics["auc"] = churn.auc(scored, target)
    wh = stored_warehouse(spark, f"{m.run_dir}/warehouse", data_dir)
    features = m.snapshot(SNAPSHOT).join(scored.drop("snapshot_date", "_p"), "customer_id")
    wh.upsert(features, "customer_features")
    wh.append(churn.run_row(spark, metrics, _parameters(), MODEL_NAME), "model_runs")
    return wh.read("model_runs")


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one snapshot of features and churn scores into customer_features."""
    m = MartInputs(spark, data_dir, materialize=True, label="features")
    scored = _scores(m)
    features = m.snapshot(SNAPSHOT, missing_return_rate=None).join(scored.drop("snapshot_date", "_p"), "customer_id",
                                                                   "left")
    wh = stored_warehouse(spark, f"{m.run_dir}/warehouse", data_dir)
    wh.upsert(features, "customer_features")
    return wh.read("customer_features").drop("feature_id")


def apply_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store delivered batches of churn scores in customer_features, refusing faulty batches whole.

    Returns the stored predictions; the faulty rows of refused batches are written beside them.
    """
    from tillroll.operators.predictions import check_predictions, stored_predictions

    pin_utc(spark)
    out = new_run_dir(spark, "predictions")
    wh = stored_warehouse(spark, f"{out}/warehouse", data_dir)
    customers = wh.read("customers")
    check_predictions(spark.read.parquet(_path(data_dir, "churn_predictions")), customers).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("violation is not null").write.parquet(f"{out}/violations")
    stored_predictions(checked).write.parquet(f"{out}/stored")
    stored = spark.read.parquet(f"{out}/stored")
    wh.upsert(stored, "customer_features", references={"customer_id": customers})
    return stored


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features at every month end of the data span."""
    from tillroll.operators.features import feature_history

    m = MartInputs(spark, data_dir)
    return feature_history(m.history, m.orders, HISTORY_FIRST_MONTH_END, HISTORY_LAST_MONTH_END)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of recency, frequency and spend per customer at every month end, and the segment before."""
    from tillroll.operators.segments import customer_segments as segments

    path = f"{new_run_dir(spark, 'segments')}/features"
    customer_feature_history(spark, data_dir).write.parquet(path)
    return segments(spark.read.parquet(path))


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and Monday week."""
    from tillroll.operators.demand import weekly_demand as weekly

    return weekly(MartInputs(spark, data_dir).history)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product week: units and the 8-week moving-average forecast with its band."""
    from tillroll.operators.demand import demand_forecast as forecast
    from tillroll.operators.demand import weekly_demand as weekly

    return forecast(weekly(MartInputs(spark, data_dir).history))


def refresh_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly units, revenue and forecasts into demand_weekly."""
    from tillroll.operators.demand import demand_forecast as forecast
    from tillroll.operators.demand import weekly_demand as weekly

    m = MartInputs(spark, data_dir, materialize=True, label="demand")
    wh = stored_warehouse(spark, f"{m.run_dir}/warehouse", data_dir)
    wh.upsert(forecast(weekly(m.history)), "demand_weekly")
    return wh.read("demand_weekly").drop("demand_id")


def backfill_late_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed weeks changed by late-arriving lines, recomputed and upserted."""
    from tillroll.operators.demand import backfill_weeks

    m = MartInputs(spark, data_dir, materialize=True, label="backfill")
    rows = backfill_weeks(m.history, BACKFILL_CUTOFF)
    rows.write.parquet(f"{m.run_dir}/backfill")
    rows = spark.read.parquet(f"{m.run_dir}/backfill")
    wh = stored_warehouse(spark, f"{m.run_dir}/warehouse", data_dir)
    wh.upsert(rows, "demand_weekly")  # stored forecasts stay
    return rows


def _drift(spark: SparkSession, data_dir: str, label: str):
    from tillroll.operators import drift
    from tillroll.operators.features import rfm_features as rfm

    m = MartInputs(spark, data_dir, materialize=True, label=label)
    report = drift.psi_report(rfm(m.orders, BASELINE_SNAPSHOT), rfm(m.orders, SNAPSHOT), "monetary_value")
    return m, drift.drift_row(spark, report, MODEL_NAME, SNAPSHOT)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of customer spending between two snapshots."""
    return _drift(spark, data_dir, "drift")[1]


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the spending drift report to drift_reports with a new report id."""
    m, row = _drift(spark, data_dir, "monitor")
    wh = Warehouse(spark, f"{m.run_dir}/warehouse")
    next_id = max_or_zero(wh.read("drift_reports"), "report_id") + 1
    wh.append(row.withColumn("report_id", F.lit(next_id).cast("bigint")), "drift_reports")
    return wh.read("drift_reports").where(F.col("report_id") == next_id)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: lines received more than two days after their invoice time."""
    from tillroll.operators.arrivals import late_line_report as late

    return late(raw_lines(spark, data_dir))


# -- daily batches ---------------------------------------------------------------

def replay_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each arrival day's lines in date order on top of the stored tables.

    Returns the stored customers afterwards with the arrival date of the batch
    that inserted each one (null for customers stored before).
    """
    from tillroll.plans import replay as replay_plan

    pin_utc(spark)
    wh = stored_warehouse(spark, new_run_dir(spark, "replay"), data_dir)
    result = replay_plan.replay(replay_plan.batch_lines(raw_lines(spark, data_dir)), wh, LOAD_TS)
    firsts = result.customers.select("customer_id", "first_batch_date")
    replay_plan.load_replay(result, wh)
    return wh.read("customers").join(firsts, "customer_id", "left").select(
        "customer_id", "country", "first_purchase", "first_batch_date")


# -- reports ---------------------------------------------------------------------

def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median price per product next to its stored price."""
    from tillroll.operators.demand import price_history

    return price_history(kept_lines(spark, data_dir), stored_tables(spark, data_dir)["products"])


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers, units and revenue per month and country, with subtotals."""
    from tillroll.operators.sales import sales_report as report

    m = MartInputs(spark, data_dir)
    return report(m.history, m.stored["orders"], m.built["orders"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month who still order in later months."""
    from tillroll.operators.retention import cohort_retention

    return cohort_retention(MartInputs(spark, data_dir, materialize=True, label="retention").history)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that share at least one order in a thousand, with their lift."""
    from tillroll.operators.baskets import bought_together

    return bought_together(MartInputs(spark, data_dir, materialize=True, label="baskets").history)


def reconcile_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and changed lines of stored orders against the delivered lines."""
    from tillroll.operators.reconcile import reconcile_orders

    stored = stored_tables(spark, data_dir)
    return reconcile_orders(normalize.build_order_items(kept_lines(spark, data_dir)), stored["orders"], stored["order_items"])


def evaluate_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors per product; the overall error is appended as a model run."""
    from tillroll.operators import churn
    from tillroll.operators.demand import forecast_errors

    run_dir = new_run_dir(spark, "forecast-errors")
    demand_forecast(spark, data_dir).write.parquet(f"{run_dir}/forecast")
    forecast = spark.read.parquet(f"{run_dir}/forecast")
    overall = forecast_errors(forecast).first()
    metrics = overall.asDict() if overall else {"weeks": 0}
    Warehouse(spark, f"{run_dir}/warehouse").append(
        churn.run_row(spark, metrics, {"window_weeks": 8}, "demand_forecast"), "model_runs")
    return forecast_errors(forecast, "stock_code")


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the delivered workbooks, identifiers as text."""
    from tillroll.sources.workbook import workbook_lines

    pin_utc(spark)
    return workbook_lines(spark.read.parquet(_path(data_dir, "workbook_files")))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery of workbooks in one run; workbooks that would break the load are refused whole."""
    from tillroll.plans.workbooks import ingest_delivery

    pin_utc(spark)
    run_dir = new_run_dir(spark, "workbooks")
    files = spark.read.parquet(_path(data_dir, "workbook_files"))
    return ingest_delivery(files, stored_warehouse(spark, f"{run_dir}/warehouse", data_dir), f"{run_dir}/delivery", LOAD_TS)
