"""Round trip: rows written as .xlsx workbooks by the test read back as raw lines."""

import datetime as dt
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.ingest import ingest
from tillroll.plans.workbooks import ingest_delivery
from tillroll.sources.raw import MissingColumnsError
from tillroll.sources.warehouse import Warehouse, stored_warehouse
from tillroll.sources.workbook import read_workbooks, workbook_lines

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref, v, shared):
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)):
        return f'<c r="{ref}"><v>{v}</v></c>'
    if isinstance(v, dt.datetime):
        serial = (v - dt.datetime(1899, 12, 30)).total_seconds() / 86400
        return f'<c r="{ref}"><v>{serial}</v></c>'
    if v.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v[7:])}</t></is></c>'
    if v not in shared:
        shared.append(v)
    return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'


def write_workbook(path, sheets):
    """A minimal .xlsx with the given sheets (lists of rows, first row the header)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = []
    parts = {}
    for k, rows in enumerate(sheets):
        body = "".join(
            f'<row r="{i + 1}">' + "".join(_cell(f"{_col(j)}{i + 1}", v, shared) for j, v in enumerate(r)) + "</row>"
            for i, r in enumerate(rows))
        parts[f"xl/worksheets/sheet{k + 1}.xml"] = f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>"
    sheet_list = "".join(f'<sheet name="S{k}" sheetId="{k + 1}" r:id="rId{k + 1}"/>' for k in range(len(sheets)))
    parts["xl/workbook.xml"] = f"<workbook {ns} {rns}><sheets>{sheet_list}</sheets></workbook>"
    rels = "".join(
        f'<Relationship Id="rId{k + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="worksheets/sheet{k + 1}.xml"/>' for k in range(len(sheets)))
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    parts["xl/sharedStrings.xml"] = f"<sst {ns}>{sst}</sst>"
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)


EMPTY = [None] * 8
NOON = dt.datetime(2014, 3, 7, 12, 0, 0, 250_000)


def test_round_trip(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    # Made-up lines: leading zeros, a guest line, an NA marker, spaces, an inline string and an empty row.
    first = [HEADER,
             ["900001", "00417", "TIN ROBOT", 4, NOON, 3.15, 70011, "Ireland"],
             ["C900002", "M", "Rebate", -2, NOON, 11.0, 70012, "Malta "],
             EMPTY,
             ["900003", "55A", "inline: owl's nest ", 9, "2014-03-08 09:30:00", 0.75, None, "NA"]]
    second = [HEADER[:7], ["900004", "DOT", "COURIER", 1, NOON, 6.4, "70013"]]
    write_workbook(os.path.join(d, "a.xlsx"), [first, second])
    write_workbook(os.path.join(d, "b.xlsx"), [[HEADER, ["900005", "31", "KITE", 5, NOON, 8.2, 70014.0, "Chile"]]])
    rows = sorted(read_workbooks(spark, d).collect(), key=lambda r: (r.sheet_no, r.row_no))
    got = [(r.sheet_no, r.row_no, r.invoice_no, r.stock_code, r.description, r.quantity, r.invoice_date, r.unit_price,
            r.customer_id, r.country) for r in rows]
    assert got == [
        (0, 2, "900001", "00417", "TIN ROBOT", 4, NOON, 3.15, "70011", "Ireland"),
        (0, 3, "C900002", "M", "Rebate", -2, NOON, 11.0, "70012", "Malta "),
        (0, 5, "900003", "55A", " owl's nest ", 9, dt.datetime(2014, 3, 8, 9, 30), 0.75, None, None),
        (1, 2, "900004", "DOT", "COURIER", 1, NOON, 6.4, "70013", None),
        (2, 2, "900005", "31", "KITE", 5, NOON, 8.2, "70014", "Chile"),
    ]


def _delivery(spark, books):
    """A table of workbooks with ids 1, 2, ...; each is a list of sheets."""
    d = tempfile.mkdtemp(prefix="wb-")
    rows = []
    for k, sheets in enumerate(books, 1):
        write_workbook(f"{d}/{k}.xlsx", sheets)
        with open(f"{d}/{k}.xlsx", "rb") as f:
            rows.append((k, "branch.xlsx", f.read()))
    return spark.createDataFrame(rows, "file_id long, file_name string, content binary")


def test_a_delivery_loads_all_but_the_faulty_workbooks(spark):
    # Made-up lines; the second book repeats the first line of the first one, and the last two have no rows and no sheets' headers.
    good = [[HEADER, ["1", "A1", "cup", 2, NOON, 1.5, "c1", "Peru"], EMPTY, ["1", "A1", "cup", 2, NOON, 1.5, "c1", "Peru"], ["2", "B2", "jar", 1, NOON, 4.0, "c2", "Peru"]],
            [HEADER[::-1], ["Peru", "c1", 9.0, NOON, 3, "pot", "C3", "1"]]]
    again = [[HEADER, ["1", "A1", "cup", 2, NOON, 1.5, "c1", "Peru"], EMPTY, ["3", "A1", "cup", 5, NOON, 1.5, "c3", "Peru"]]]
    faulty = [[HEADER, ["4", "D4", "lid", 2, NOON, 1.5, "c4", "Peru"], EMPTY, ["5", "E" * 21, "tap", 1, NOON, 2.0, "c4", "Peru"]]]
    lacking = [[[*HEADER[:5], "Customer ID"], ["6", "A1", "cup", 1, NOON, "c1"], EMPTY], [["Invoice"], ["7"]]]
    files = _delivery(spark, [good, again, faulty, lacking, [[HEADER]], [[]]])
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, f"{root}/warehouse")
    report = [tuple(r) for r in ingest_delivery(files, wh, f"{root}/first").orderBy("file_id").collect()]
    everything = ", ".join(sorted(HEADER))
    assert report == [
        (1, "loaded", None, 4, 3), (2, "loaded", None, 2, 1), (3, "violation", None, 2, 0),
        (4, "missing_columns", "Country, Price", 2, 0), (5, "loaded", None, 0, 0), (6, "missing_columns", everything, 0, 0),
    ]
    stored = wh.read("order_items").orderBy("item_id").collect()
    assert [(r.stock_code, r.quantity, str(r.line_total)) for r in stored] == [("A1", 2, "3.00"), ("B2", 1, "4.00"), ("C3", 3, "27.00"), ("A1", 5, "7.50")]
    reasons = {tuple(r) for r in spark.read.parquet(f"{root}/first/violations").collect()}
    assert reasons == {(3, "products", "E" * 21, "too_long"), (3, "order_items", "3/2097156", "too_long")}

    rerun = ingest_delivery(files, wh, f"{root}/second").collect()
    assert {r.file_id: r.status for r in rerun} == {r[0]: r[1] for r in report}
    assert sum(r.inserted_items for r in rerun) == 0 and wh.read("order_items").count() == 4


def test_workbooks_are_judged_as_if_each_came_alone(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.001/workbook_files.parquet")
    together = {r.file_id: r.status for r in jobs.ingest_workbooks(spark, f"{data_root}/sf0.001").collect()}
    root = tempfile.mkdtemp(prefix="wh-")
    for file_id in sorted(together)[3:7]:
        wh = stored_warehouse(spark, f"{root}/{file_id}", f"{data_root}/sf0.001")
        lines = workbook_lines(files.where(F.col("file_id") == file_id)).withColumn("received_at", F.lit("2024-03-01").cast("timestamp_ntz"))
        loads = ingest(lines, wh)
        assert together[file_id] == ("loaded" if all(x.status == "loaded" for x in loads) else "violation")


def test_missing_column_fails(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    write_workbook(os.path.join(d, "a.xlsx"), [[HEADER[:6], ["1", "A", "X", 1, dt.datetime(2011, 1, 1), 1.0]]])
    with pytest.raises(MissingColumnsError, match="missing expected columns"):
        read_workbooks(spark, d)
