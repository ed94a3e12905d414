"""Spreadsheet workbooks (.xlsx) as a Spark source.

A folder of workbooks becomes one typed table.  Each file is one row of the
binary-file source, so files are decoded in parallel, one task per file
batch; a workbook cannot be split, so the job scales with the number of
files.  Decoding reads only cell values from one worksheet, by its name or else the first, with
``zipfile``, ``expat`` and ``xml.etree``: shared and inline strings, numbers, booleans,
and date cells (by their number format) in the 1900 or 1904 date system.
The caller's schema gives the column types; the header row names the
columns.
"""

import datetime
import functools
import io
import itertools
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulaspark.session import write_table

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Elements of a worksheet, as the parser names them.
ROW, CELL, VALUE, INLINE, TEXT = (f"{MAIN_NS}}}{tag}" for tag in ("row", "c", "v", "is", "t"))
CHUNK_BYTES = 1 << 18
ROW_TAG = re.compile(rb"<row[\s/>]")
# Column letters, style, kind, value and inline text.
PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>)'
)

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)])


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", cleaned, re.IGNORECASE))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{MAIN_NS}}}t"))


def decode_workbook(content: bytes, schema: T.StructType, sheet: str | None = None, batch_rows: int = 20_000):
    """Yield pandas frames of one worksheet's rows under ``schema``."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{{{MAIN_NS}}}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    epoch = datetime.datetime(1904, 1, 1) if date1904 else datetime.datetime(1899, 12, 30)
    sheets = {s.get("name"): s.get(f"{{{REL_NS}}}id") for s in wb.iter(f"{{{MAIN_NS}}}sheet")}
    if sheet is not None and sheet not in sheets:
        raise ValueError(f"no sheet named {sheet!r}, only {list(sheets)}")
    rid = sheets[sheet] if sheet is not None else next(iter(sheets.values()))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"

    shared = []
    if "xl/sharedStrings.xml" in names:
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iter(f"{{{MAIN_NS}}}si")]
    date_styles = set()
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in styles.iter(f"{{{MAIN_NS}}}numFmt")}
        xfs = styles.find(f"{{{MAIN_NS}}}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{{{MAIN_NS}}}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(str(i))

    def date_value(text):
        return epoch + datetime.timedelta(microseconds=round(float(text) * 86_400_000_000))

    # A sheet has few columns and few whole days, so each is worked out once.
    column_of = functools.cache(_column_index)
    day_value = functools.cache(date_value)

    def cell_value(style, kind, value, inline):
        if kind == "inlineStr":
            return inline
        if not value:
            return None
        if kind == "s":
            return shared[int(value)]
        if kind in ("str", "e"):
            return value
        if kind == "b":
            return value == "1"
        if (style or "0") in date_styles:
            return day_value(value) if value.isdigit() else date_value(value)
        return float(value)

    fields = schema.fields
    positions = None

    def convert(found):
        return pd.DataFrame({f.name: _to_series([r.get(pos) for r in found], f.dataType) for f, pos in zip(fields, positions)})

    rows = []
    with zf.open(sheet_path) as fh:
        for row in _sheet_rows(fh):
            values = {column_of(cell[0]): cell_value(*cell[1:]) for cell in row}
            if positions is None:
                header = [values.get(i) for i in range(max(values, default=-1) + 1)]
                positions = _positions([None if x is None else str(x) for x in header], fields)
                continue
            rows.append(values)
            if len(rows) >= batch_rows:
                yield convert(rows)
                rows.clear()
    if positions is None:
        _positions([], fields)
    if rows:
        yield convert(rows)


def _sheet_rows(sheet):
    """The rows of an open worksheet, each a list of cells: column letters,
    type, style, value and inline text.

    Most programs write cells in one plain form, which a pattern reads several
    times faster than a parser.  Rows in any other form are parsed, and so is
    the whole sheet if its rows can't be told apart by their tags alone.
    """
    head = sheet.read(CHUNK_BYTES)
    plain = re.match(rb"(\xef\xbb\xbf)?(<\?xml[^>]*\?>)?\s*(<worksheet[^>]*>)", head)
    encoding = re.match(rb"[^>]*encoding=[\"']([^\"']+)", head)
    if not plain or encoding and encoding[1].lower() != b"utf-8":
        yield from _parsed_rows(itertools.chain([head], iter(lambda: sheet.read(CHUNK_BYTES), b"")))
        return
    # What declares the prefixes that a row may use.
    root = plain[3]
    left, chunk, begun = b"", head, b""
    while chunk:
        left += chunk
        if b"<!" in left:
            # Comments and quoted sections may hold tags.
            yield from _parsed_rows(itertools.chain([begun, left], iter(lambda: sheet.read(CHUNK_BYTES), b"")))
            return
        *whole, left = left.split(b"</row>")
        for part in whole:
            text = part[ROW_TAG.search(part).start():].decode()
            cells = PLAIN_CELL.findall(text)
            if text.count("<c") == len(cells) and text.count("<row") == 1 and "&" not in text and "\r" not in text:
                yield cells
            else:
                yield from _parsed_rows([root, text.encode(), b"</row></worksheet>"])
        if whole:
            begun = root + b"<sheetData>"
        chunk = sheet.read(CHUNK_BYTES)
    empty = ROW_TAG.search(left)
    if empty:
        yield from _parsed_rows([root, left[empty.start():left.index(b"</sheetData>")], b"</worksheet>"])


def _parsed_rows(chunks):
    """As ``_sheet_rows``, from a worksheet's XML in any form."""
    rows, row = [], []
    cell, text, value, inline = {}, "", "", ""

    def start(name, attributes):
        nonlocal cell, text, value, inline
        text = ""
        if name == CELL:
            cell, value, inline = attributes, "", ""

    def characters(data):
        nonlocal text
        text += data

    def end(name):
        nonlocal row, value, inline
        if name == VALUE:
            value = text
        elif name == TEXT:
            inline += text
        elif name == CELL:
            row.append((cell["r"].rstrip("0123456789"), cell.get("s", ""), cell.get("t", ""), value, inline))
        elif name == ROW:
            rows.append(row)
            row = []

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, characters, end
    for chunk in chunks:
        parser.Parse(chunk)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)


def _positions(header: list[str | None], fields: list[T.StructField]) -> list[int]:
    """Where the header has each declared column."""
    missing = [f.name for f in fields if f.name not in header]
    if missing:
        raise ValueError(f"the columns {missing} are missing")
    return [header.index(f.name) for f in fields]


def _to_series(raw, dtype) -> pd.Series:
    def empty(x):
        return x is None or (isinstance(x, str) and x == "")

    if isinstance(dtype, T.StringType):
        out = []
        for x in raw:
            if not x and empty(x):
                out.append(None)
            elif isinstance(x, float):
                out.append(str(int(x)) if x.is_integer() else repr(x))
            else:
                out.append(str(x))
        return pd.Series(out, dtype="object")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        kind = "Int32" if isinstance(dtype, T.IntegerType) else "Int64"
        return pd.Series([int(x) if type(x) is float else None if empty(x) else int(float(x)) for x in raw], dtype=kind)
    if isinstance(dtype, T.DoubleType):
        return pd.Series([None if empty(x) else float(x) for x in raw], dtype="float64")
    if isinstance(dtype, T.BooleanType):
        return pd.Series([None if empty(x) else bool(x) for x in raw], dtype="object")
    if isinstance(dtype, T.DateType):
        return pd.Series([None if empty(x) else _as_datetime(x).date() for x in raw], dtype="object")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return pd.Series([None if empty(x) else _as_datetime(x) for x in raw], dtype="datetime64[us]")
    raise TypeError(f"unsupported column type {dtype}")


def _as_datetime(x):
    if isinstance(x, datetime.datetime):
        return x
    if isinstance(x, str):
        return datetime.datetime.fromisoformat(x)
    return datetime.datetime(1899, 12, 30) + datetime.timedelta(microseconds=round(float(x) * 86_400_000_000))


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, sheet: str | None = None) -> DataFrame:
    """All rows of the sheet of every ``.xlsx`` file in ``folder``."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    files = listing.select("path", "content")
    n_files = listing.select("path").count()

    # Ship this module's decoder to Python workers by value, so executors do
    # not need the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                try:
                    yield from decode_workbook(bytes(content), schema, sheet)
                except Exception as error:
                    raise ValueError(f"{path}: {error}") from error

    spread = files.repartition(max(1, n_files), F.col("path"))
    return spread.mapInPandas(decode, schema)


def ingest_workbooks(spark: SparkSession, folder: str, schema: T.StructType, name: str, sheet: str | None = None) -> DataFrame:
    """Decode every workbook in ``folder`` and write the rows as one table."""
    return write_table(read_workbooks(spark, folder, schema, sheet), name)
