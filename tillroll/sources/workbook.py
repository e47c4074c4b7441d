"""Workbook exports (.xlsx) as raw invoice lines, decoded in parallel, one task per file.

A workbook is a zip of XML parts and cannot be split, so files are the unit of
parallelism: Spark lists and reads them with the ``binaryFile`` source and each
task decodes its files with ``zipfile`` and ``xml.etree``, yielding rows in
bounded chunks. Every sheet's first row is its header. Identifier columns stay
text (whole numbers without a trailing ``.0``), the invoice time may be a date
serial or text, and the usual missing-value markers read as null. Sheets are
numbered across files in path order, then by position in the workbook. Rows have their
number in the sheet, the header being 1.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schemas import REQUIRED_COLUMNS
from tillroll.sources.raw import MissingColumnsError

# Header names in the exported workbooks and the column names used here.
SOURCE_COLUMNS = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}
TEXT_COLUMNS = {"invoice_no", "stock_code", "description", "customer_id", "country"}

# Cell texts read as missing, as a spreadsheet reader does by default.
MISSING_MARKERS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_EPOCH = dt.datetime(1899, 12, 30)

DECODED_SCHEMA = (
    "path string, sheet_index int, row_no bigint, invoice_no string, stock_code string, description string, "
    "quantity string, invoice_date string, unit_price string, customer_id string, country string, "
    "received_at timestamp_ntz"
)
_DECODED_COLUMNS = [c.split()[0] for c in DECODED_SCHEMA.split(", ")]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheets(z: zipfile.ZipFile) -> list[str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.find("m:sheets", _NS):
        target = targets[s.get(_REL)].lstrip("/")
        out.append(target if target.startswith("xl/") else f"xl/{target}")
    return out


def _cell_value(c, shared: list[str]) -> tuple[str | None, bool]:
    """The cell's text and whether it is a number cell."""
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return (_text(node) if node is not None else None), False
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return shared[int(v.text)], False
    if kind == "b":
        return ("TRUE" if v.text == "1" else "FALSE"), False
    if kind in ("str", "e"):
        return v.text, False
    return v.text, True


def _rows(z: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list]]:
    """Each row's number in its sheet and its cells; rows without a number follow the one before."""
    number = 0
    for _, row in ET.iterparse(z.open(part)):
        if row.tag != f"{{{_NS['m']}}}row":
            continue
        number = int(row.get("r") or number + 1)
        values: dict[int, tuple[str | None, bool]] = {}
        for c in row.findall("m:c", _NS):
            values[_col_index(c.get("r"))] = _cell_value(c, shared)
        row.clear()
        width = max(values) + 1 if values else 0
        yield number, [values.get(i, (None, False)) for i in range(width)]


def _number_text(s: str | None) -> str | None:
    """A number cell in an identifier column as text: whole numbers without '.0'."""
    if s is None:
        return None
    try:
        f = float(s)
    except ValueError:
        return s
    return str(int(f)) if f.is_integer() and "e" not in s.lower() else s


def _naive(ts) -> pd.Timestamp:
    t = pd.Timestamp(ts)
    return t.tz_convert(None) if t.tzinfo is not None else t


def sheet_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The header row of every sheet; only the first row of each sheet is parsed."""
    for files in batches:
        out = []
        for path, content in zip(files["path"], files["content"]):
            z = zipfile.ZipFile(io.BytesIO(content))
            shared = []
            if "xl/sharedStrings.xml" in z.namelist():
                shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
            for part in _sheets(z):
                for _, values in _rows(z, part, shared):
                    out.extend({"path": path, "name": v} for v, _ in values if v)
                    break
        yield pd.DataFrame(out, columns=["path", "name"])


def _decoded_frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_DECODED_COLUMNS, dtype=object)
    return frame.astype({"sheet_index": "int32", "row_no": "int64", "received_at": "datetime64[us]"})


def decode_files(batches: Iterator[pd.DataFrame], chunk: int = 50_000) -> Iterator[pd.DataFrame]:
    """Decode binaryFile rows into one output row per non-empty sheet line."""
    for files in batches:
        for path, content, mtime in zip(files["path"], files["content"], files["modificationTime"]):
            z = zipfile.ZipFile(io.BytesIO(content))
            shared = []
            if "xl/sharedStrings.xml" in z.namelist():
                shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
            out = []
            for sheet_index, part in enumerate(_sheets(z)):
                header = None
                for row_no, values in _rows(z, part, shared):
                    if header is None:
                        header = [h if h is not None else "" for h, _ in values]
                        continue
                    if all(v is None or v == "" for v, _ in values):
                        continue
                    rec = {"path": path, "sheet_index": sheet_index, "row_no": row_no, "received_at": _naive(mtime)}
                    for i, name in enumerate(header):
                        target = SOURCE_COLUMNS.get(name)
                        if target is None:
                            continue
                        v, numeric = values[i] if i < len(values) else (None, False)
                        if v is not None and v in MISSING_MARKERS:
                            v = None
                        if numeric and target in TEXT_COLUMNS and target != "description":
                            v = _number_text(v)
                        rec[target] = v
                    out.append(rec)
                    if len(out) >= chunk:
                        yield _decoded_frame(out)
                        out = []
            if out:
                yield _decoded_frame(out)


def _timestamp(c):
    """A date serial (days since 1899-12-30, to the millisecond) or an ISO-like text as a zone-less time."""
    serial = c.try_cast("double")
    from_serial = F.timestamp_millis(F.round((serial - 25569) * 86_400_000).cast("bigint")).cast("timestamp_ntz")
    return F.when(serial.isNotNull(), from_serial).otherwise(F.to_timestamp_ntz(c))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines of every workbook under ``path`` (glob patterns allowed).

    Fails like ``validate_columns`` when a required column is missing from the
    union of all sheet headers; a column missing from only some sheets is null
    there. ``received_at`` is the file's modification time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    names = files.mapInPandas(sheet_headers, "path string, name string").select("name").distinct().collect()
    present = {SOURCE_COLUMNS[r["name"]] for r in names if r["name"] in SOURCE_COLUMNS}
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(f"missing expected columns: {missing}")
    decoded = files.mapInPandas(decode_files, DECODED_SCHEMA)
    sheets = decoded.select("path", "sheet_index").distinct().withColumn(
        "sheet_no", (F.dense_rank().over(Window.orderBy("path", "sheet_index")) - 1).cast("int"))
    lines = decoded.join(sheets, ["path", "sheet_index"])
    return lines.select("row_no", "sheet_no", *_typed_values(), "received_at")


def _typed_values() -> list[Column]:
    return [
        F.col("invoice_no"), F.col("stock_code"), F.col("description"),
        F.col("quantity").try_cast("double").cast("int").alias("quantity"),
        _timestamp(F.col("invoice_date")).alias("invoice_date"),
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.col("customer_id"), F.col("country"),
    ]


def workbook_lines(files: DataFrame) -> DataFrame:
    """Raw invoice lines of workbooks held in a table (file_id, content).

    Sheets count from 1 in tab order and rows from 1 at the header. A column that a sheet lacks is null.
    """
    one_each = files.select(F.col("file_id").cast("string").alias("path"), "content",
                            F.lit(None).cast("timestamp").alias("modificationTime"))
    decoded = one_each.repartition("path").mapInPandas(decode_files, DECODED_SCHEMA)
    return decoded.select(F.col("path").cast("bigint").alias("file_id"), (F.col("sheet_index") + 1).alias("sheet_no"),
                          "row_no", *_typed_values())


def missing_columns(files: DataFrame) -> DataFrame:
    """(file_id, missing_columns): the required headers that no sheet of a workbook has, in alphabetical order.

    Workbooks with all columns have null. Only the first row of each sheet is parsed.
    """
    contents = files.select(F.col("file_id").cast("string").alias("path"), "content")
    headers = contents.repartition("path").mapInPandas(sheet_headers, "path string, name string").groupBy("path").agg(F.collect_set("name").alias("names"))
    required = F.array(*[F.lit(c) for c in sorted(SOURCE_COLUMNS)])
    absent = F.array_except(required, F.coalesce("names", F.array().cast("array<string>")))
    return files.select("file_id", F.col("file_id").cast("string").alias("path")).join(headers, "path", "left").select(
        "file_id", F.when(F.size(absent) > 0, F.array_join(absent, ", ")).alias("missing_columns"))
