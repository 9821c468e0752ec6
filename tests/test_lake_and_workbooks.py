"""The workbook reader on hand-built workbooks, and the lake catalog inventory."""

from __future__ import annotations

import os
import uuid
import zipfile

from rimon.plans import lake as lake_jobs
from rimon.sources import lake
from rimon.sources.workbooks import column_index, read_workbooks, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def make_workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """Write a minimal workbook whose sheets hold the given ``<sheetData>`` inner XML."""
    entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="/xl/worksheets/s{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f"<workbook {NS} {R_NS}><sheets>{entries}</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PKG}>{rels}</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(shared) + "</sst>")
        for i, body in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")


SHARED = ["<si><t>name</t></si>", "<si><t> code </t></si>", "<si><r><t>Rich </t></r><r><t>text</t></r></si>",
          "<si><t>flag</t></si>"]
FIRST = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12.5</v></c><c r="D2" t="b"><v>1</v></c></row>'
    '<row r="3"></row>'
    '<row r="5"><c r="B5" t="inlineStr"><is><t>&lt;x&gt; &amp; y</t></is></c></row>'
    '<row><c t="str"><v>no ref</v></c><c><v>7</v></c></row>'
)
SECOND = '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>other</t></is></c></row>'


def test_column_index():
    assert [column_index(r) for r in ("A1", "Z9", "AA3", "AB7", "ba")] == [0, 25, 26, 27, 52]


def test_sheet_rows_reads_each_cell_kind(tmp_path):
    path = str(tmp_path / "one.xlsx")
    make_workbook(path, {"First": FIRST, "Second": SECOND}, SHARED)
    rows = list(sheet_rows(open(path, "rb").read()))
    assert rows == [(1, {0: "name", 1: " code ", 3: "flag"}),
                    (2, {0: "Rich text", 1: "12.5", 3: "TRUE"}),
                    (5, {1: "<x> & y"}),
                    (6, {0: "no ref", 1: "7"})]
    assert list(sheet_rows(open(path, "rb").read(), "Second")) == [(1, {0: "name"}), (2, {0: "other"})]


def test_read_workbooks_by_header(spark, tmp_path):
    make_workbook(str(tmp_path / "a.xlsx"), {"First": FIRST, "Second": SECOND}, SHARED)
    make_workbook(str(tmp_path / "b.xlsx"), {"First": SECOND}, SHARED)
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = sorted(tuple(r) for r in read_workbooks(spark, str(tmp_path), ["name", "code", "missing"]).collect())
    assert got == [("a.xlsx", 2, "Rich text", "12.5", None),
                   ("a.xlsx", 5, None, "<x> & y", None),
                   ("a.xlsx", 6, "no ref", "7", None),
                   ("b.xlsx", 2, "other", None, None)]
    named = read_workbooks(spark, str(tmp_path / "a.xlsx"), ["name"], sheet="Second").collect()
    assert [tuple(r) for r in named] == [("a.xlsx", 2, "other")]


def test_catalog_inventory_lists_lake_tables(spark, sf001, tmp_path):
    names = lake.register_lake(spark, sf001)
    assert "graph.products" in names
    spark.range(3).write.parquet(str(tmp_path / "extra"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS default.inventory_extra USING parquet LOCATION '{tmp_path / 'extra'}'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS of_others LOCATION '{tmp_path / 'others'}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS of_others.inventory_extra USING parquet LOCATION '{tmp_path / 'extra'}'")
    spark.range(2).createOrReplaceTempView("inventory_view")
    inv = lake_jobs.catalog_inventory(spark, sf001).collect()
    pairs = [(r.schema_name, r.table_name) for r in inv]
    assert pairs == sorted(pairs)
    assert {s for s, _ in pairs} <= set(lake.LAKE_LAYOUT)
    assert {f"{s}.{t}" for s, t in pairs} >= set(names)
    counts = {r.table_name: r.n_rows for r in inv if r.schema_name == "graph"}
    assert counts["products"] == spark.read.parquet(os.path.join(sf001, "products.parquet")).count()
    # Registering again re-points the tables without duplicating them.
    again = lake_jobs.catalog_inventory(spark, sf001).collect()
    assert [(r.schema_name, r.table_name) for r in again] == pairs


def test_long_sheet_comes_out_whole_in_chunks(spark, tmp_path):
    n = 25_000
    body = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>' + "".join(
        f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>org {i}</t></is></c><c r="B{i}"><v>{i}</v></c></row>'
        for i in range(2, n + 2))
    make_workbook(str(tmp_path / "long.xlsx"), {"Sheet": body}, ["<si><t>name</t></si>", "<si><t>code</t></si>"])
    df = read_workbooks(spark, str(tmp_path), ["name", "code"])
    rows = df.collect()
    assert len(rows) == n
    assert sorted(r.row_number for r in rows) == list(range(2, n + 2))
    assert all(r.name == f"org {r.row_number}" and r.code == str(r.row_number) for r in rows)


def test_register_lake_leaves_managed_tables_alone(spark, sf001, tmp_path):
    db = f"lake_guard_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    spark.range(3).write.mode("errorifexists").saveAsTable(f"{db}.products")
    try:
        lake.register_lake(spark, sf001, {db: ("products",)})
    except ValueError as exc:
        assert "managed" in str(exc)
    else:
        raise AssertionError("a managed table must not be replaced")
    assert spark.table(f"{db}.products").count() == 3
