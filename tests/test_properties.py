"""Property checks: Spark cleaning against a plain-Python statement of the rules.

Inputs are small made-up invoice lines with nulls, odd spacing, case, NaN prices
and repeats; the Python version follows the rules line by line in source order.
"""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import cleaning, normalize
from tillroll.schemas import NON_PRODUCT_CODES, RAW_SCHEMA
from tillroll.sources.raw import typed_lines

INVOICES = ["100", "C100", "c101", " C102", None, "103"]
CODES = ["A1", "POST", "POST ", "m", "M", " B2", None, "D"]
CUSTOMERS = ["7", " 7", " ", None, "8\t"]
COUNTRIES = ["UK", "UK ", None, "\xa0France"]
DESCS = ["T-LIGHT", " kid's 3d ", None, "CRÈME"]
DATES = [dt.datetime(2011, 1, 1, 9, 0), dt.datetime(2011, 1, 2, 9, 0), None]

line = st.tuples(
    st.sampled_from(INVOICES), st.sampled_from(CODES), st.sampled_from(DESCS),
    st.sampled_from([2, 1, 0, -1, None]), st.sampled_from(DATES),
    st.sampled_from([1.5, 0.0, -2.0, None, float("nan"), 2.555]), st.sampled_from(CUSTOMERS),
    st.sampled_from(COUNTRIES), st.sampled_from([0, 1]),
)


def _frame(spark, lines):
    rows = [(i + 1, sheet, inv, code, desc, q, d, p, c, ctry, dt.datetime(2011, 2, 1))
            for i, (inv, code, desc, q, d, p, c, ctry, sheet) in enumerate(lines)]
    return typed_lines(spark.createDataFrame(rows, RAW_SCHEMA))


def _reason(r):
    if r["invoice_no"] is not None and r["invoice_no"].startswith("C"):
        return "cancellation"
    if r["customer_id"] is None:
        return "missing_customer"
    if r["quantity"] is not None and r["quantity"] <= 0:
        return "bad_quantity"
    if r["unit_price"] is not None and r["unit_price"] <= 0:
        return "bad_price"
    if r["stock_code"] in NON_PRODUCT_CODES:
        return "non_product"
    return None


def _python_clean(rows):
    rows = sorted(rows, key=lambda r: (r["sheet_no"], r["row_no"]))
    seen, kept, rejected = set(), [], {}
    for r in rows:
        reason = _reason(r)
        if reason is None:
            key = tuple(r[k] for k in cleaning.DUPLICATE_KEY)
            if key in seen:
                reason = "duplicate"
            else:
                seen.add(key)
                kept.append(r)
        if reason:
            rejected[r["row_no"]] = reason
    return kept, rejected


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=0, max_size=25))
def test_clean_matches_python_rules(spark, lines):
    typed = _frame(spark, lines)
    rows = [r.asDict() for r in typed.collect()]
    for r in rows:
        if r["unit_price"] is not None and math.isnan(r["unit_price"]):
            r["unit_price"] = None
    exp_kept, exp_rejected = _python_clean(rows)
    kept, rejected = cleaning.clean(typed)
    got_rejected = dict(rejected.select("row_no", "reject_reason").collect())
    assert got_rejected == exp_rejected
    got = {r["row_no"]: r for r in kept.collect()}
    assert set(got) == {r["row_no"] for r in exp_kept}
    for r in exp_kept:
        g = got[r["row_no"]]
        for c in ["customer_id", "stock_code", "country"]:
            assert g[c] == (r[c].strip() if r[c] is not None else None)
        assert g["description"] == (r["description"].strip().title() if r["description"] is not None else None)
        assert g["invoice_no"] == r["invoice_no"]


@settings(max_examples=10, deadline=None)
@given(st.lists(line, min_size=1, max_size=25), st.integers(min_value=1, max_value=6))
def test_tables_do_not_depend_on_partitioning(spark, lines, parts):
    typed = _frame(spark, lines)
    a = normalize.normalize(cleaning.kept_lines(typed))
    b = normalize.normalize(cleaning.kept_lines(typed.repartition(parts)))
    for name in ["customers", "products", "orders"]:
        assert sorted(map(tuple, a[name].collect()), key=repr) == sorted(map(tuple, b[name].collect()), key=repr)
