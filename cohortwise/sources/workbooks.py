"""Parallel ingest of a folder of spreadsheet workbooks (.xlsx).

Files are listed and read as binary by Spark; each task decodes its own files
(Office Open XML: a zip of XML parts) and emits typed rows, so a folder of
thousands of workbooks is read by the whole cluster. Only the first sheet is
read; its first row is the header and, optionally, one column is the index.
Cells are matched to the requested columns by header text (trimmed,
case-insensitive). Shared strings, inline strings, numbers, booleans and blank
or missing cells are handled; a header-only sheet yields no rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def column_number(letters: str) -> int:
    """0-based column number of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    out = []
    for si in root.findall("m:si", _NS):
        out.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    return out


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, dict[int, object]]]:
    """(row number, {column number: value}) of the first sheet's rows, in sheet
    order. Files may leave blank rows out, so a row's own number counts."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[tuple[int, dict[int, object]]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, object] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = column_number(_CELL_REF.match(ref).group(1)) if ref else i
            kind = c.get("t")
            if kind == "inlineStr":
                t = c.find("m:is", _NS)
                cells[col] = "".join(x.text or "" for x in t.iter(f"{{{_NS['m']}}}t")) if t is not None else ""
                continue
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                continue
            if kind == "s":
                cells[col] = strings[int(v.text)]
            elif kind == "b":
                cells[col] = v.text == "1"
            elif kind in ("str", "e"):
                cells[col] = v.text
            else:
                cells[col] = float(v.text)
        rows.append((int(row.get("r") or (rows[-1][0] + 1 if rows else 1)), cells))
    return rows


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        try:
            f = float(value)
        except (TypeError, ValueError):
            return None
        return int(f) if f == int(f) else None
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(value, float) and value == int(value):
        return str(int(value))
    return str(value)


def read_workbooks(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, tuple[str, T.DataType]],
    index_col: tuple[str, T.DataType] | None = None,
) -> DataFrame:
    """Read every ``.xlsx`` under ``path`` into one typed table.

    ``columns`` maps header text (matched trimmed and case-insensitively) to
    an output name and type; headers not listed are ignored and listed ones
    missing from a sheet give NULL. ``index_col`` names and types the first
    column, whatever its header. Output columns: ``source_file``, ``row_number``
    (sheet row, the header being row 1), the index column, then ``columns``.
    """
    wanted = {h.strip().lower(): (name, dtype) for h, (name, dtype) in columns.items()}
    fields = [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.IntegerType())]
    if index_col:
        fields.append(T.StructField(index_col[0], index_col[1]))
    fields += [T.StructField(name, dtype) for name, dtype in columns.values()]
    schema = T.StructType(fields)
    names = [f.name for f in fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                if not rows:
                    continue
                out = []
                header = rows[0][1]
                positions = {}
                for col, text in header.items():
                    key = str(text).strip().lower()
                    if key in wanted:
                        positions[wanted[key][0]] = (col, wanted[key][1])
                for number, cells in rows[1:]:
                    rec = {"source_file": file, "row_number": number}
                    if index_col:
                        rec[index_col[0]] = _convert(cells.get(0), index_col[1])
                    for name, dtype in columns.values():
                        col = positions.get(name)
                        rec[name] = _convert(cells.get(col[0]), dtype) if col else None
                    out.append(rec)
                yield pd.DataFrame(out, columns=names)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(decode, schema)
