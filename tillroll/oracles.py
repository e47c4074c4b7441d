"""SQL statements of what several jobs return, for checking them with another engine.

The statements are written for DuckDB over the same tables registered as views
under their own names (``invoice_lines``, ``loaded_orders``, ...). They restate
each job's rules independently of the Spark plans; they are slow, single-node
references for tests, not part of any job.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from tillroll.functions.text import WHITESPACE

_SQL_DIR = Path(__file__).parent / "sql"


def _whitespace_sql() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def expand(text: str, **params: str) -> str:
    """Expand the building blocks and parameters of a statement's text."""
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))

    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key == "ws":
            return _whitespace_sql()
        if key in params:
            return params[key]
        if (_SQL_DIR / f"{key}.sql").exists():
            return statement(key, **params)
        return m.group(0)

    return _PLACEHOLDER.sub(sub, text)


@cache
def statement(name: str, **params: str) -> str:
    """A statement with its building blocks (other statements) and parameters expanded."""
    return expand((_SQL_DIR / f"{name}.sql").read_text(), **params)


_RULE_PREDICATES = {
    "drop_cancellations": "starts_with(invoice_no, 'C')",
    "drop_missing_customer": "customer_id IS NULL",
    "drop_nonpositive_quantity": "quantity <= 0",
    "drop_nonpositive_price": "unit_price <= 0",
    "drop_non_product_codes": "stock_code IN ('POST', 'D', 'M', 'BANK CHARGES', 'CRUK', 'C2', 'DOT')",
}


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL for the jobs whose result SQL can state exactly."""
    out = {name: statement("drop_one_rule", predicate=pred, lines="invoice_lines") for name, pred in _RULE_PREDICATES.items()}
    out["drop_nonpositive_price"] = statement(
        "drop_one_rule", predicate=_RULE_PREDICATES["drop_nonpositive_price"], lines=f"({statement('raw_typed')})")
    out.update({
        "typed_scan": statement("raw_typed"),
        "validate_columns": "SELECT * FROM invoice_lines",
        "union_sheets": "SELECT * FROM invoice_lines",
        "dedupe_lines": statement("first_of_repeats"),
        "strip_text": statement("stripped_raw_lines"),
        "quarantine_rejected_lines": statement("rejected_lines"),
        "cleaning_audit": statement("cleaning_audit"),
        "build_customers": statement("customers_from_kept"),
        "first_purchase_by_customer": statement("customers_from_kept"),
        "build_orders": statement("orders_from_kept"),
        "build_order_items": statement("items_from_kept"),
        "profile_nulls": statement("raw_profile"),
        "profile_ranges": statement("raw_ranges"),
        "preview_rows": statement("first_ten_lines"),
        "sample_distinct": statement("first_distinct_values"),
        "late_line_report": statement("late_lines_per_day"),
        "order_key_scan": statement("stored_order_keys"),
        "title_case": statement("distinct_titles"),
        "clean_invoice_lines": statement("kept_lines_tidied"),
        "build_products": statement("products_from_kept"),
        "order_history": statement("order_history"),
        "order_totals": statement("order_totals"),
        "rfm_features": statement("rfm_at_snapshot", snapshot="2023-06-30"),
        "activity_features": statement("activity_at_snapshot", snapshot="2023-06-30"),
        "return_rate": statement("return_rate_at_snapshot", snapshot="2023-06-30"),
        "churn_target": statement("churn_target_at_snapshot", snapshot="2022-12-31"),
        "weekly_demand": statement("weekly_demand"),
        "demand_forecast": statement("demand_forecast"),
        "customer_feature_history": statement("customer_feature_history"),
        "customer_segments": statement("customer_segments"),
        "sales_report": statement("sales_report"),
        "line_total": statement("item_line_totals"),
        "load_customers": statement("new_customers"),
        "load_products": statement("new_products"),
        "load_orders": statement("new_orders"),
        "load_order_items": statement("new_order_items"),
        "stored_integrity_report": statement("stored_integrity"),
        "resolve_order_ids": statement("resolved_lines"),
        "orphan_items": statement("orphan_lines"),
        "assign_surrogate_keys": statement("new_surrogate_keys"),
        "load_summary": statement("load_counts"),
        "normalize_invoices": statement("normalized_counts"),
        "profile_columns": statement("raw_columns"),
        "profile_raw_invoices": statement("raw_column_profile"),
        "apply_defaults": statement("new_product_defaults"),
        "backfill_late_weeks": statement("backfill_weeks"),
        "check_unique": statement("duplicate_keys"),
        "check_foreign_keys": statement("dangling_references"),
        "check_not_null": statement("missing_required_values"),
        "apply_churn_predictions": statement("stored_predictions"),
        "churn_training_set": statement("churn_training_rows", snapshot="2022-12-31"),
    })
    return out
