"""Round trips through CSV part files and workbooks written here."""

import datetime as dt
import gzip
import io
import os
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from basketledger.plans.retail_jobs import import_till_workbooks
from basketledger.sources import csv
from basketledger.sources.csv import read_csv, write_csv
from basketledger.sources.schemas import BASKET_LINES, ENRICHED_LINES
from basketledger.sources import workbook
from basketledger.sources.tables import land
from basketledger.sources.workbook import read_workbooks

# Product names are made up to exercise quoting: commas, quotes, double and trailing spaces,
# accents, an empty string and a missing value.
NAMES = ['Chips, "Salt" 175g', "Two  Spaces 150g ", " Lead 90g", "Crème Fraîche 175g", "", None]


def test_csv_round_trip(spark, scratch):
    rows = [
        (i, dt.date(2018, 7, 1) + dt.timedelta(days=i), 1000 + i, 10 + i, name, i, Decimal("1.50") * i,
         "YOUNG SINGLES/COUPLES" if i % 2 else None, "Mainstream ", "Brand", 175 if i else None, 0.1 * i or None)
        for i, name in enumerate(NAMES)
    ]
    df = spark.createDataFrame(rows, ENRICHED_LINES)
    write_csv(df, os.path.join(scratch, "out"))
    back = read_csv(spark, os.path.join(scratch, "out"), ENRICHED_LINES)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_csv_part_files_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_IN_A_FILE", 3)
    path = os.path.join(scratch, "small")
    write_csv(spark.range(10).coalesce(1), path)
    files = read_csv(spark, path, spark.range(1).schema).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [1, 3, 3, 3]


def test_csv_files_are_compressed(spark, scratch):
    path = os.path.join(scratch, "compressed")
    write_csv(spark.range(1000).select(F.lit("YOUNG SINGLES/COUPLES").alias("lifestage")).coalesce(1), path)
    (file,) = [f for f in os.listdir(path) if f.startswith("part-")]
    assert os.path.getsize(os.path.join(path, file)) < 1000
    with gzip.open(os.path.join(path, file), "rt") as lines:
        assert lines.read().splitlines() == ["lifestage"] + ["YOUNG SINGLES/COUPLES"] * 1000


def _workbook(rows):
    cells = []
    for r, values in enumerate(rows, start=1):
        out = []
        for c, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if isinstance(v, str):
                out.append(f'<c r="{ref}" t="s"><v>{SHARED.index(v)}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = f'<worksheet xmlns="{ns}"><sheetData>{"".join(cells)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{ns}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in SHARED) + "</sst>"
    book = (f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


HEADER = [f.name for f in BASKET_LINES.fields]
SHARED = HEADER + ["Kettle 175g", "Crème  Fraîche 90g ", "abc"]


def test_workbook_read_types_nulls_and_quarantine(spark, scratch):
    good = [1, 43282, 5, 1000, 7, 3, "Kettle 175g", 2, 4.2]
    empty_cells = [2, None, 5, None, 8, 4, "Crème  Fraîche 90g ", 1, None]
    bad = [3, 43283, 5, 1001, 9, 4, "Kettle 175g", "abc", 1.5]  # qty is text: quarantined
    with open(os.path.join(scratch, "a.xlsx"), "wb") as fh:
        fh.write(_workbook([HEADER, good, empty_cells]))
    with open(os.path.join(scratch, "b.xlsx"), "wb") as fh:
        fh.write(_workbook([HEADER, bad]))
    rows, quarantine = read_workbooks(spark, scratch, BASKET_LINES)
    got = sorted(map(tuple, rows.collect()))
    assert got == [
        (1, 43282, 5, 1000, 7, 3, "Kettle 175g", 2, Decimal("4.20")),
        (2, None, 5, None, 8, 4, "Crème  Fraîche 90g ", 1, None),
    ]
    q = [(r.column_name, r.cell) for r in quarantine.collect()]
    assert q == [("qty", "abc")]


def test_sheet_rows_cell_forms():
    # A made-up sheet: inline and rich-text strings, a cell without a reference (it follows the
    # previous cell), an empty cell, a shared string and a row with no cells.
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="C1"><v>3</v></c><c><v>4</v></c></row>'
        '<row r="2"><c r="B2"/><c r="AA2" t="inlineStr"><is><r><t>x</t></r><r><t xml:space="preserve"> y</t></r></is></c>'
        '<c r="AB2" t="s"><v>0</v></c></row>'
        '<row r="3"/>'
        '</sheetData></worksheet>'
    )
    sst = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           '<si><t>shared &amp; kept</t></si></sst>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"/>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", sst)
    rows = list(workbook.sheet_rows(buf.getvalue()))
    assert rows == [(1, {0: "a", 2: "3", 3: "4"}), (2, {26: "x y", 27: "shared & kept"}), (3, {})]


def _sheet(rows: str) -> bytes:
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"/>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>s</t></si></sst>')
    return buf.getvalue()


# Made-up rows: a styled empty cell, an escaped and an empty text, a shared string.
USUAL = ('<row r="1" spans="1:3"><c r="A1" s="1"/><c r="B1"><v>2.5</v></c><c r="C1" t="inlineStr"><is><t>a &amp; b</t></is></c></row>\n'
         '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="AA2" t="inlineStr"><is><t xml:space="preserve"></t></is></c></row>')
USUAL_CELLS = [(1, {1: "2.5", 2: "a & b"}), (2, {0: "s", 26: ""})]


def test_usual_sheets_are_read_without_building_elements(monkeypatch):
    monkeypatch.setattr(workbook, "_parsed_rows", None)
    assert list(workbook.sheet_rows(_sheet(USUAL))) == USUAL_CELLS


def test_sheets_are_decoded_by_columns(monkeypatch):
    monkeypatch.setattr(workbook, "_parsed_rows", None)
    monkeypatch.setattr(workbook, "PIECE_BYTES", 100)
    # Made-up rows: shared and inline text in one column, accents, row numbers of one to three digits.
    rows = "".join(
        f'<row r="{r}"><c r="A{r}"><v>{r * 7}</v></c>'
        + (f'<c r="ZB{r}" s="1" t="s"><v>0</v></c>' if r % 2 else f'<c r="ZB{r}" t="inlineStr"><is><t>é &lt; {r}</t></is></c>')
        + "</row>"
        for r in range(1, 121)
    )
    pieces = list(workbook.sheet_cells(_sheet(rows)))
    assert len(pieces) > 20 and all(set(columns) == {0, 677} for _, columns in pieces)
    assert list(workbook.sheet_rows(_sheet(rows))) == [(r, {0: str(r * 7), 677: "s" if r % 2 else f"é < {r}"}) for r in range(1, 121)]


def test_unusual_rows_are_read_too():
    for row, cells in {
        '<row r="3"/>': {},
        '<row r="3"><c r="A3"><f>1+1</f><v>2</v></c></row>': {0: "2"},
        '<row r="3"><c r="A3"><v></v></c><c><v>4</v></c></row>': {1: "4"},
        '<row r="3"><!-- <c r="B3"><v>1</v></c> --><c r="A3"><v><![CDATA[5]]></v></c></row>': {0: "5"},
    }.items():
        last = '<row r="4"><c r="A4"><v>7</v></c></row>'
        assert list(workbook.sheet_rows(_sheet(USUAL + row + last))) == [*USUAL_CELLS, (3, cells), (4, {0: "7"})]
        assert list(workbook.sheet_rows(_sheet(USUAL + row))) == [*USUAL_CELLS, (3, cells)]


def test_plain_numbers_are_typed_while_decoding(spark, scratch, monkeypatch):
    # Made-up cells: plain numbers, numbers written in other ways, a text and a too large number.
    header = ["merchant_id", "contract_number", "date_payment", "payment"]
    schema = "merchant_id bigint, contract_number bigint, date_payment date, payment int"
    rows = [[1, 7, 43101, 50], [2, "5.0", None, -3], [3, "1e2", 43102, "abc"], [4, None, 43103, 4000000000]]
    monkeypatch.setitem(globals(), "SHARED", [*header, "5.0", "1e2", "abc"])
    with open(os.path.join(scratch, "a.xlsx"), "wb") as fh:
        fh.write(_workbook([header, *rows]))
    declared = spark.createDataFrame([], schema).schema
    cells = workbook.workbook_cells(spark, scratch, declared).collect()
    assert [(r.merchant_id, r._number_merchant_id, r.contract_number, r._number_contract_number) for r in cells] == [
        (None, 1, "7", None), (None, 2, "5.0", None), (None, 3, "1e2", None), (None, 4, None, None)
    ]
    typed = workbook.typed_workbook_rows(spark, scratch, declared).collect()
    assert [(*r[2:6], [tuple(b) for b in r.bad]) for r in typed] == [
        (1, 7, dt.date(2018, 1, 1), 50, []),
        (2, 5, None, -3, []),
        (3, 100, dt.date(2018, 1, 2), None, [("payment", "abc")]),
        (4, None, dt.date(2018, 1, 3), None, [("payment", "4000000000")]),
    ]


def test_import_loses_no_row(spark, scratch):
    # Made-up faults: an amount between two cents, and a workbook without a qty column.
    sound = [1, 43282, 5, 1000, 7, 3, "Kettle 175g", 2, 4.2000000000000002]
    unfit = [2, 43282, 5, 1000, 7, 3, "Kettle 175g", 2, 4.204]
    without_qty = [h for h in HEADER if h != "qty"]
    books = os.path.join(scratch, "books")
    os.makedirs(books)
    for name, rows in {
        "a.xlsx": [HEADER, sound, unfit],
        "b.xlsx": [without_qty, [3, 43283, 5, 1001, 9, 4, "Kettle 175g", 1.5]],
        "c.xlsx": [without_qty],
    }.items():
        with open(os.path.join(books, name), "wb") as fh:
            fh.write(_workbook(rows))
    rows = import_till_workbooks(spark, books, os.path.join(scratch, "out")).collect()
    assert sorted((r.line_seq, r.qty, r.tot_sales, r.rejected) for r in rows) == [
        (1, 2, Decimal("4.20"), None), (2, 2, None, "tot_sales"), (3, None, Decimal("1.50"), "qty")
    ]
    landed = {n: spark.read.parquet(os.path.join(scratch, "out", n)) for n in
              ("basket_lines", "rejected_lines", "incomplete_headers")}
    assert [r.line_seq for r in landed["basket_lines"].collect()] == [1]
    assert {(r.line_seq, r.bad[0].cell) for r in landed["rejected_lines"].collect()} == {(2, "4.204"), (3, None)}
    headers = {(r.source_file[-6:], *r.missing_columns) for r in landed["incomplete_headers"].collect()}
    assert headers == {("b.xlsx", "qty"), ("c.xlsx", "qty")}
    assert landed["rejected_lines"].columns == ["source_file", "source_row", *HEADER, "bad"]


def test_rejected_rows_are_sought_by_a_pushed_filter(spark, scratch):
    # Made-up workbook with one sound row and one with a text for a number.
    sound = [1, 43282, 5, 1000, 7, 3, "Kettle 175g", 2, 4.2]
    with open(os.path.join(scratch, "a.xlsx"), "wb") as fh:
        fh.write(_workbook([HEADER, sound, [2, *sound[1:7], "abc", None]]))
    typed = land(workbook.typed_workbook_rows(spark, scratch, BASKET_LINES), os.path.join(scratch, "typed"))
    assert [(r.line_seq, r.rejected) for r in typed.orderBy("line_seq").collect()] == [(1, None), (2, "qty")]
    rejected = workbook.rejected_rows(typed)
    assert [r.line_seq for r in rejected.collect()] == [2]
    assert "IsNotNull(rejected)" in rejected._jdf.queryExecution().toString().split("PushedFilters: ")[1]
