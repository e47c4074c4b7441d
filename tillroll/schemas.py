"""Column names, types, limits and warehouse table definitions."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns every raw invoice source must carry.
REQUIRED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Source position: sheet (annual export) then line within it.
POSITION_COLUMNS = ["sheet_no", "row_no"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("sheet_no", T.IntegerType(), False),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Administrative stock codes that are not products (postage, discount, manual,
# bank charges, charity, carriage, dotcom postage); matched exactly, untrimmed.
NON_PRODUCT_CODES = ["POST", "D", "M", "BANK CHARGES", "CRUK", "C2", "DOT"]

# Character limits of the stored text columns.
TEXT_LIMITS = {
    "customers": {"customer_id": 50, "country": 100},
    "products": {"stock_code": 20},
    "orders": {"invoice_no": 20, "country": 100},
    "order_items": {"stock_code": 20},
}

PRICE_TYPE = T.DecimalType(10, 2)
LINE_TOTAL_TYPE = T.DecimalType(12, 2)


def _f(name, dtype, nullable=True, comment=None):
    meta = {"comment": comment} if comment else {}
    return T.StructField(name, dtype, nullable, meta)


# The eight warehouse tables. Key and reference rules are enforced by the
# checks in tillroll.operators.quality before every write.
WAREHOUSE_SCHEMAS = {
    "customers": T.StructType([
        _f("customer_id", T.StringType(), False, "Unique customer identifier from source data"),
        _f("country", T.StringType()),
        _f("first_purchase", T.DateType()),
        _f("created_at", T.TimestampType()),
    ]),
    "products": T.StructType([
        _f("stock_code", T.StringType(), False, "Product code, one row per unique SKU"),
        _f("description", T.StringType(), False),
        _f("unit_price", PRICE_TYPE),
        _f("is_active", T.BooleanType()),
        _f("created_at", T.TimestampType()),
    ]),
    "orders": T.StructType([
        _f("order_id", T.LongType(), False, "Surrogate key, increasing in load order"),
        _f("invoice_no", T.StringType(), False),
        _f("customer_id", T.StringType()),
        _f("invoice_date", T.TimestampType(), False),
        _f("country", T.StringType()),
        _f("created_at", T.TimestampType()),
    ]),
    "order_items": T.StructType([
        _f("item_id", T.LongType(), False, "Surrogate key, increasing in source order"),
        _f("order_id", T.LongType()),
        _f("stock_code", T.StringType()),
        _f("quantity", T.IntegerType(), False),
        _f("unit_price", PRICE_TYPE, False, "Price per unit rounded to cents"),
        _f("line_total", LINE_TOTAL_TYPE, True, "Quantity times unit price"),
    ]),
    "customer_features": T.StructType([
        _f("feature_id", T.LongType(), False, "Surrogate key, kept when a row is replaced"),
        _f("customer_id", T.StringType()),
        _f("snapshot_date", T.DateType(), False),
        _f("recency_days", T.IntegerType()),
        _f("frequency", T.IntegerType()),
        _f("monetary_value", T.DecimalType(12, 2)),
        _f("avg_order_value", T.DecimalType(10, 2)),
        _f("return_rate", T.DecimalType(5, 4)),
        _f("days_active", T.IntegerType()),
        _f("churn_score", T.DecimalType(5, 4), True, "Model output, filled by the scoring job"),
        _f("churn_label", T.BooleanType()),
    ]),
    "demand_weekly": T.StructType([
        _f("demand_id", T.LongType(), False, "Surrogate key, kept when a row is replaced"),
        _f("stock_code", T.StringType()),
        _f("week_start", T.DateType(), False),
        _f("units_sold", T.IntegerType()),
        _f("revenue", T.DecimalType(12, 2)),
        _f("forecast_units", T.IntegerType()),
        _f("forecast_lower", T.IntegerType()),
        _f("forecast_upper", T.IntegerType()),
    ]),
    "model_runs": T.StructType([
        _f("run_id", T.StringType(), False),
        _f("model_name", T.StringType()),
        _f("run_date", T.TimestampType()),
        _f("mlflow_run_id", T.StringType()),
        _f("metrics", T.StringType(), True, "JSON"),
        _f("parameters", T.StringType(), True, "JSON"),
        _f("status", T.StringType()),
    ]),
    "drift_reports": T.StructType([
        _f("report_id", T.LongType(), False),
        _f("model_name", T.StringType()),
        _f("report_date", T.DateType()),
        _f("drift_detected", T.BooleanType()),
        _f("psi_score", T.DecimalType(8, 6)),
        _f("details", T.StringType(), True, "JSON"),
    ]),
}

TABLE_COMMENTS = {
    "customers": "One row per unique customer",
    "products": "Product catalogue, one row per unique SKU",
    "orders": "One row per invoice",
    "order_items": "One row per invoice line",
    "customer_features": "Customer features and churn scores per snapshot date",
    "demand_weekly": "Units, revenue and forecasts per product and week",
    "model_runs": "One row per model training or evaluation run",
    "drift_reports": "Population stability reports per model and date",
}

# Columns that follow from others of their row, for stored rows written without them.
DERIVED_COLUMNS = {"order_items": {"line_total": "cast(quantity * unit_price as decimal(12, 2))"}}

# Load order of the four tables the ingest job fills.
LOAD_ORDER = ["customers", "products", "orders", "order_items"]
ALL_TABLES = LOAD_ORDER + ["customer_features", "demand_weekly", "model_runs", "drift_reports"]

# Tables stored per partition value, so that an upsert rewrites only the
# partitions it touches (one feature snapshot, or the weeks recomputed).
PARTITION_COLUMNS = {
    "customer_features": "snapshot_date",
    "demand_weekly": "week_start",
}

# Ids that an upsert gives to new rows.
ID_COLUMNS = {"customer_features": "feature_id", "demand_weekly": "demand_id"}

# Natural or surrogate keys of the warehouse tables.
TABLE_KEYS = {
    "customers": ["customer_id"],
    "products": ["stock_code"],
    "orders": ["order_id"],
    "order_items": ["item_id"],
    "customer_features": ["customer_id", "snapshot_date"],
    "demand_weekly": ["stock_code", "week_start"],
    "model_runs": ["run_id"],
    "drift_reports": ["report_id"],
}
