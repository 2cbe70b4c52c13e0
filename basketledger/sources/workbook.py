"""Spreadsheet workbooks (.xlsx) read in parallel, one task per file.

Spark has no workbook source. The files are listed and loaded with the ``binaryFile`` source;
each file is decoded on an executor (``mapInArrow``) into the cells of its first sheet, matched to
the declared columns by the header row. Columns of plain numbers get their type while they are
decoded. The text of all others is typed in Spark with ``try_cast``: a row with a cell that does not fit its declared type, or from a workbook whose header
lacks a declared column, is routed to a quarantine. A workbook cannot be split, so parallelism
follows the number of files.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice
from operator import or_
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from basketledger.functions.dates import SERIAL_ORIGIN

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}


# Bytes of a sheet that are decoded at a time.
PIECE_BYTES = 1 << 20
ROWS_IN_A_BATCH = 10_000
# A piece of a sheet: the numbers of its rows and, per column number, the text of their cells (null if absent).
Cells = tuple[np.ndarray, dict[int, pa.Array]]


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text runs of a string item (``<t>`` possibly inside ``<r>`` runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("pr:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _code(two: str) -> int:
    return ord(two[0]) << 8 | ord(two[1])


def _unescaped(texts: pa.Array) -> pa.Array:
    if not any(pc.any(pc.match_substring(texts, mark)).as_py() for mark in "&\r"):
        return texts
    codes = texts.dictionary_encode()
    values = [ET.fromstring(f"<t>{v}</t>").text if "&" in v or "\r" in v else v for v in codes.dictionary.to_pylist()]
    return pa.array(values, pa.string()).take(codes.indices)


def _usual_cells(data: bytes, shared: pa.Array) -> Cells | None:
    """Cells of whole rows in the form that spreadsheet programs write, found for all rows at once by the places of
    their tags, which takes a fraction of the time of building elements. None if any row has another form."""
    text = np.frombuffer(data, np.uint8)

    def at(places: np.ndarray) -> np.ndarray:
        return text.take(places, mode="clip")

    def reads(places: np.ndarray, expected: str) -> bool:
        return all((at(places + i) == ord(ch)).all() for i, ch in enumerate(expected))

    def spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts between ``starts`` and ``ends`` at even places, what lies between them at odd ones."""
        offsets = np.column_stack([starts, ends]).astype(np.int32)
        return pa.StringArray.from_buffers(max(offsets.size - 1, 0), pa.py_buffer(offsets), pa.py_buffer(data))

    opened, closed = np.flatnonzero(text == ord("<")), np.flatnonzero(text == ord(">"))
    if len(opened) != len(closed) or (opened > closed).any() or (opened[1:] < closed[:-1]).any():
        return None
    # The first two letters tell the tags apart.
    tag = at(opened + 1).astype(np.uint16) << 8 | at(opened + 2)
    rows, ends, cells = (np.flatnonzero(tag == _code(x)) for x in ("ro", "/r", "c "))
    if len(rows) != len(ends) or rows[0] != 0 or (rows[1:] != ends[:-1] + 1).any() or not reads(opened[rows], '<row r="'):
        return None
    filled = cells[at(closed[cells] - 1) != ord("/")]

    def follow(after: np.ndarray, *tags: str) -> bool:
        return all((tag.take(after + i, mode="clip") == _code(x)).all() for i, x in enumerate(tags, 1))

    inline = tag.take(filled + 1, mode="clip") == _code("is")
    strings = filled[inline]
    spaced = tag.take(strings + 2, mode="clip") == _code("t ")
    # Every tag must belong to a row or to a cell found, or something was passed over.
    if (
        len(tag) != 2 * len(rows) + len(cells) + 3 * len(filled) + 2 * len(strings)
        or not follow(filled[~inline], "v>", "/v", "/c")
        or not follow(strings[spaced], "is", "t ", "/t", "/i", "/c")
        or not follow(strings[~spaced], "is", "t>", "/t", "/i", "/c")
        or not reads(opened[filled], '<c r="')
    ):
        return None

    numbers, digits, place = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), opened[rows] + 8
    while (more := at(place + digits) - ord("0") < 10).any():
        numbers = np.where(more, numbers * 10 + (at(place + digits) - ord("0")), numbers)
        digits += more
    row = np.repeat(np.arange(len(rows)), np.diff(np.searchsorted(filled, [*rows, len(tag)])))
    column, place = np.zeros(len(filled), np.int64), opened[filled] + 6
    for _ in range(3):
        letter = at(place) - ord("A")
        if not (more := letter < 26).any():
            break
        column = np.where(more, column * 26 + letter + 1, column)
        place += more
    place += digits[row]
    if not column.all() or not reads(place, '"'):
        return None

    # What follows the reference, such as a style, tells the kind of a cell.
    is_shared, is_inline = np.zeros(len(filled), bool), np.zeros(len(filled), bool)
    described = np.flatnonzero(closed[filled] > place + 1)
    if len(described):
        kinds = spans(place[described] + 1, closed[filled[described]])[::2].dictionary_encode()
        which, names = kinds.indices.to_numpy(), kinds.dictionary.to_pylist()
        is_shared[described] = np.array([' t="s"' in k for k in names])[which]
        is_inline[described] = np.array([' t="inlineStr"' in k for k in names])[which]
    if (is_inline != inline).any():
        return None

    before = filled + 1 + inline
    starts, stops = closed[before] + 1, opened[before + 1]
    texts = spans(starts, stops)
    texts.validate(full=True)
    # A number cell without a number is empty.
    held = np.flatnonzero(inline | (stops > starts))
    held = held[np.argsort(column[held].astype(np.uint16), kind="stable")]
    columns = {}
    for ids in np.split(held, np.flatnonzero(np.diff(column[held])) + 1) if len(held) else []:
        cell = np.full(len(rows), -1)
        cell[row[ids]] = ids
        if np.count_nonzero(cell >= 0) != len(ids):
            return None
        found = _unescaped(texts.take(pa.array(2 * cell, mask=cell < 0)))
        if is_shared[ids].any():
            refers = pa.array((cell >= 0) & is_shared[cell])
            found = pc.if_else(refers, shared.take(pc.if_else(refers, found, None).cast(pa.int32())), found)
        columns[int(column[ids[0]]) - 1] = found
    return numbers, columns


def _usual_pieces(sheet, shared: pa.Array) -> Iterator[Cells | None]:
    """Pieces of a sheet as :func:`_usual_cells` finds them. Ends with None at the first piece in another form."""
    rest, begun = b"", False
    while piece := sheet.read(PIECE_BYTES):
        rest += piece
        start, end = 0 if begun else max(rest.find(b"<row"), 0), rest.rfind(b"</row>") + 6
        if end < 6:
            if len(rest) > 2 * PIECE_BYTES:
                break
            continue
        # Rows may be separated by line breaks; a comment before the first row could hold anything.
        found = None if b"<!" in rest[:start] else _usual_cells(rest[start:end], shared)
        if found is None:
            break
        yield found
        rest, begun = rest[end:], True
    else:
        if b"<row" not in rest and b"</sheetData>" in rest:
            return
    yield None


def _parsed_rows(sheet, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """Rows of a sheet in any form."""
    # Children are matched by their full tag names rather than with path expressions,
    # which are several times slower per cell.
    main = f"{{{_NS['m']}}}"
    row_tag, cell_tag, value_tag, inline_tag = main + "row", main + "c", main + "v", main + "is"
    columns: dict[str, int] = {}
    for _, elem in ET.iterparse(sheet, events=("end",)):
        if elem.tag != row_tag:
            continue
        cells: dict[int, str] = {}
        pos = 0
        for c in elem:
            if c.tag != cell_tag:
                continue
            ref = c.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                col = columns.get(letters)
                if col is None:
                    col = columns[letters] = _column_number(letters)
            else:
                col = pos
            pos = col + 1
            kind = c.get("t", "n")
            value = None
            for part in c:
                if kind == "inlineStr":
                    if part.tag == inline_tag:
                        value = _text(part)
                elif part.tag == value_tag and part.text is not None:
                    value = shared[int(part.text)] if kind == "s" else part.text
            if value is not None:
                cells[col] = value
        yield int(elem.get("r", "0")), cells
        elem.clear()


def sheet_cells(content: bytes) -> Iterator[Cells]:
    """The first sheet of a workbook, piece by piece."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        path, done = _first_sheet_path(zf), 0
        with zf.open(path) as fh:
            head = fh.read(1000)
        declared = re.match(rb"""\s*<\?xml[^>]*encoding=["']([^"']+)""", head)
        if declared is None or declared[1].lower() == b"utf-8":
            with zf.open(path) as fh:
                for piece in _usual_pieces(fh, pa.array(shared, pa.string())):
                    if piece is None:
                        break
                    yield piece
                    done += len(piece[0])
                else:
                    return
        with zf.open(path) as fh:
            for rows in batched(islice(_parsed_rows(fh, shared), done, None), ROWS_IN_A_BATCH):
                filled = sorted({i for _, cells in rows for i in cells})
                columns = {i: pa.array([cells.get(i) for _, cells in rows], pa.string()) for i in filled}
                yield np.array([n for n, _ in rows], np.int64), columns


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Rows of the first sheet as ``(row_number, {column_index: text})``; absent cells are absent."""
    for numbers, columns in sheet_cells(content):
        texts = {i: column.to_pylist() for i, column in columns.items()}
        for at, number in enumerate(numbers.tolist()):
            yield number, {i: column[at] for i, column in texts.items() if column[at] is not None}


def _number_type(dtype: T.DataType) -> T.DataType | None:
    """What a plain number in a cell of the declared type is read as: dates are day serials."""
    if isinstance(dtype, T.DateType):
        return T.IntegerType()
    return dtype if isinstance(dtype, (T.IntegralType, T.DecimalType)) else None


def _plain_numbers(texts: pa.Array, dtype: pa.DataType) -> pa.Array | None:
    """``texts`` as numbers, or None if any is more than digits with a sign or point, or does not fit."""
    if texts.null_count == len(texts):
        return None
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    marks = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    # "-", "." and "/" come just before the digits; no number type reads a "/".
    if (marks - ord("-") > ord("9") - ord("-")).any():
        return None
    try:
        return texts.cast(dtype)
    except pa.ArrowInvalid:
        return None


def _decoder(names: list[str], schema: pa.Schema):
    numeric = [n for n in names if f"_number_{n}" in schema.names]

    def batch(path: str, absent: list[str], numbers: pa.Array, columns: list[pa.Array]) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(v, schema.field(f).type), len(numbers)) for f, v in (("source_file", path), ("absent", absent))]
        texts, typed = dict(zip(names, columns)), []
        for n in numeric:
            dtype = schema.field(f"_number_{n}").type
            found = _plain_numbers(texts[n], dtype)
            typed.append(pa.nulls(len(numbers), dtype) if found is None else found)
            if found is not None:
                texts[n] = pa.nulls(len(numbers), pa.string())
        return pa.RecordBatch.from_arrays([same[0], numbers, same[1], *texts.values(), *typed], schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                path, header = path.as_py(), None
                for numbers, columns in sheet_cells(content.as_py()):
                    filled = np.zeros(len(numbers), bool)
                    for column in columns.values():
                        filled |= column.is_valid().to_numpy(zero_copy_only=False)
                    if header is None:
                        header = {column[0].as_py(): i for i, column in columns.items()}
                        filled[0] = False
                    none = pa.nulls(len(numbers), pa.string())
                    found = [columns.get(header.get(n), none) for n in names]
                    if not filled.all():
                        numbers, found = numbers[filled], [column.filter(pa.array(filled)) for column in found]
                    if len(numbers):
                        yield batch(path, [n for n in names if n not in header], pa.array(numbers), found)
                if absent := [n for n in names if n not in (header or {})]:
                    yield batch(path, absent, pa.nulls(1, pa.int64()), [pa.nulls(1, pa.string())] * len(names))

    return decode


def workbook_cells(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    """Cells of the first sheet of every ``*.xlsx`` file in ``folder``, one row per data row, with
    the columns named by the header row.

    A cell is either text, in the column of its name, or a plain number, in ``_number_<name>``.
    ``absent`` lists the columns that the header lacks. A workbook that lacks any also has one row
    without a ``source_row``, so it shows even if it holds no data.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder)
        .select("path", "content")
    )
    numbers = {f"_number_{f.name}": _number_type(f.dataType) for f in declared.fields}
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("source_row", T.LongType()),
            T.StructField("absent", T.ArrayType(T.StringType())),
        ]
        + [T.StructField(n, T.StringType()) for n in declared.names]
        + [T.StructField(n, dtype) for n, dtype in numbers.items() if dtype is not None]
    )
    return files.mapInArrow(_decoder(declared.names, to_arrow_schema(schema)), schema)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    """The cell's text as ``dtype``, or NULL if it does not fit.

    Plain numbers are cast at once; only others take the longer way over wide decimals.
    """
    number = raw.try_cast("decimal(38,10)")
    if isinstance(dtype, T.DateType):
        day = F.coalesce(raw.try_cast("int"), F.when(number == F.floor(number), number.cast("int")))
        return F.coalesce(F.date_add(F.lit(SERIAL_ORIGIN), day), F.when(number.isNull(), raw.try_cast("date")))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.coalesce(raw.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DecimalType):
        # Cells hold binary fractions, so 3.45 may read 3.4500000000000002; 3.456 does not fit.
        near = F.when(F.abs(number - F.round(number, dtype.scale)) <= 1e-6, F.round(number, dtype.scale).try_cast(dtype))
        plain = raw.rlike(rf"^-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?$") if dtype.scale else raw.rlike("^-?[0-9]+$")
        return F.when(plain, raw.try_cast(dtype)).otherwise(near)
    return raw.try_cast(dtype)


def typed_workbook_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every data row of every workbook in ``folder`` with the declared columns typed, its source
    file and row, and ``bad``: the columns (with the cell's text) that did not fit their type or that
    the header lacks. Workbooks with such a header have one more row, without a ``source_row``.

    ``rejected`` names the columns in ``bad`` and is NULL without any. A landed table is filtered by it, as
    Parquet then skips the row groups without a fault, which it cannot do by a list."""
    cells = workbook_cells(spark, folder, schema)

    def typed_cell(name: str, dtype: T.DataType) -> Column:
        if _number_type(dtype) is None:
            return _typed(F.col(name), dtype)
        number = F.col(f"_number_{name}")
        if isinstance(dtype, T.DateType):
            number = F.date_add(F.lit(SERIAL_ORIGIN), number)
        return F.coalesce(number, _typed(F.col(name), dtype))

    typed = cells.select("*", *[typed_cell(f.name, f.dataType).alias(f"_typed_{f.name}") for f in schema.fields])

    def unfit(name: str) -> Column:
        return F.col(name).isNotNull() & F.col(f"_typed_{name}").isNull()

    def fault(name: str) -> Column:
        entry = F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell"))
        return F.when(unfit(name) | F.array_contains("absent", name), entry)

    # Nearly all rows are sound, so the list is only put together for others.
    any_fault = reduce(or_, [unfit(n) for n in schema.names], F.size("absent") > 0)
    no_faults = F.array().cast("array<struct<column_name:string,cell:string>>")
    faults = F.array_compact(F.array(*[fault(n) for n in schema.names]))
    rows = typed.select(
        "source_file",
        "source_row",
        *[F.col(f"_typed_{n}").alias(n) for n in schema.names],
        F.when(any_fault, faults).otherwise(no_faults).alias("bad"),
    )
    return rows.withColumn("rejected", F.when(F.size("bad") > 0, F.array_join("bad.column_name", ",")))


def data_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("source_row").isNotNull())


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Data rows with a fault, and their failing cells in ``bad``."""
    return data_rows(typed).filter(F.col("rejected").isNotNull()).drop("rejected")


def incomplete_headers(typed: DataFrame) -> DataFrame:
    """Workbooks whose header lacks declared columns, with the names of those columns."""
    return typed.filter(F.col("source_row").isNull()).select(
        "source_file", F.col("bad.column_name").alias("missing_columns")
    )


def split_typed(typed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows without a fault (with the declared schema) and the failing cells of the others."""
    sound = data_rows(typed).filter(F.col("rejected").isNull())
    rows = sound.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    quarantine = rejected_rows(typed).select(
        "source_file", "source_row", F.explode("bad").alias("b")
    ).select("source_file", "source_row", "b.column_name", "b.cell")
    return rows, quarantine


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined cells from every workbook in ``folder``.

    Returns ``(rows, quarantine)``: ``rows`` has the declared ``schema`` and holds the data rows
    whose every filled cell fits its type (empty cells become NULL); ``quarantine`` lists each
    failing cell with its file, row, column and text (none if the header lacks the column). Land :func:`typed_workbook_rows` first when
    both are needed, so each workbook is decoded once.
    """
    return split_typed(typed_workbook_rows(spark, folder, schema), schema)
