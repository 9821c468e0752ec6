"""Bulk ingestion of spreadsheet workbooks (``.xlsx``).

Hand-maintained sheets such as the organisation registry or the curated
endpoint list arrive as workbooks.  A folder of them is listed with the
``binaryFile`` source and each file is decoded on an executor in
``mapInPandas``, so many workbooks are read in parallel and none passes
through the driver.  A workbook is a zip of XML parts; only the parts needed
for cell text are read.
"""

from __future__ import annotations

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# XML namespaces of the workbook parts.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference: ``A1`` is 0, ``AB7`` is 27."""
    letters = _CELL_REF.match(ref.upper()).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node: ET.Element) -> str:
    """Concatenated ``<t>`` texts below ``node`` (plain and rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(_tag("t")))


def _sheet_part(zf: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.find(_tag("sheets"))
    entries = [] if sheets is None else list(sheets)
    if not entries:
        raise ValueError("workbook has no sheets")
    chosen = entries[0] if sheet is None else next((s for s in entries if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rel_id = chosen.get(f"{{{DOC_REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, dict[int, str]]]:
    """``(row number, {column index: text})`` for each non-empty row of a sheet.

    ``sheet`` names the sheet; ``None`` takes the first.  Shared, inline and
    formula strings are returned as text, numbers as written in the file and
    booleans as ``TRUE``/``FALSE``.  Empty cells are absent from the dict.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(_tag("si"))]
        part = _sheet_part(zf, sheet)
        with zf.open(part) as stream:
            last_row = 0
            sheet_data = None
            for event, node in ET.iterparse(stream, events=("start", "end")):
                if event == "start":
                    if node.tag == _tag("sheetData"):
                        sheet_data = node
                    continue
                if node.tag != _tag("row"):
                    continue
                row_no = int(node.get("r") or last_row + 1)
                last_row = row_no
                cells: dict[int, str] = {}
                for pos, c in enumerate(node.iter(_tag("c"))):
                    kind, v = c.get("t", "n"), c.find(_tag("v"))
                    if kind == "inlineStr":
                        value = _text(c)
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text.strip() == "1" else "FALSE"
                    else:
                        value = v.text
                    if value not in (None, ""):
                        cells[column_index(c.get("r")) if c.get("r") else pos] = value
                # Drop finished rows from the tree, so memory does not grow with the sheet.
                node.clear()
                if sheet_data is not None:
                    sheet_data.clear()
                if cells:
                    yield row_no, cells


# Rows per output batch: a sheet of up to a million rows leaves the decoder in pieces of this size.
CHUNK_ROWS = 10_000


def _empty(columns: Sequence[str]) -> dict[str, list]:
    return {"file_name": [], "row_number": [], **{c: [] for c in columns}}


def workbook_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField("file_name", StringType(), False),
                       StructField("row_number", IntegerType(), False),
                       *[StructField(c, StringType(), True) for c in columns]])


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str], sheet: str | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of one sheet of every workbook below ``path``, as text columns named by the header row.

    The first non-empty row is the header; each requested column takes the
    first header cell equal to its name after trimming, and a column the
    sheet lacks is NULL.  Every other row becomes an output row with the
    workbook's file name and its row number in the sheet (the header being
    row 1 in a sheet that starts at the top).  Empty cells are NULL.
    """
    columns = list(columns)
    schema = workbook_schema(columns)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", True).load(path).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                position: dict[str, int] = {}
                for idx, name in sorted(header[1].items()):
                    position.setdefault(name.strip(), idx)
                name = os.path.basename(file_path)
                out = _empty(columns)
                for row_no, cells in rows:
                    out["file_name"].append(name)
                    out["row_number"].append(row_no)
                    for c in columns:
                        idx = position.get(c)
                        out[c].append(None if idx is None else cells.get(idx))
                    if len(out["file_name"]) >= CHUNK_ROWS:
                        yield pd.DataFrame(out).astype({"row_number": "int32"})
                        out = _empty(columns)
                if out["file_name"]:
                    yield pd.DataFrame(out).astype({"row_number": "int32"})

    return files.mapInPandas(decode, schema)
