"""Readers for feed files as they land: ZIP archives, ATOM XML, JSON pages and sheets.

Every reader is a Spark scan over a path or glob, so the files are split
across tasks by Spark and nothing passes through the driver.  Python runs
only where Spark has no reader: listing and unpacking ZIP archives, one
archive per row of the ``binaryFile`` source.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import IO
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


MEMBER_SCHEMA = ("archive string, member string, compressed_bytes bigint, bytes bigint, "
                 "reject_reason string")
MEMBER_TEXT_SCHEMA = "archive string, member string, text string, reject_reason string"


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _members(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
    for b in batches:
        rows = []
        for path, content in zip(b["path"], b["content"]):
            archive = _name(path)
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    infos = [i for i in zf.infolist() if not i.is_dir()]
                    rows += [(archive, i.filename, i.compress_size, i.file_size, None) for i in infos]
            except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError) as exc:
                rows.append((archive, None, None, None, f"unreadable archive: {type(exc).__name__}"))
        yield pd.DataFrame(rows, columns=["archive", "member", "compressed_bytes", "bytes", "reject_reason"])


def _well_formed(text: bytes) -> str | None:
    parser = expat.ParserCreate()
    try:
        parser.Parse(text, True)
    except expat.ExpatError as exc:
        return f"malformed XML: {expat.ErrorString(exc.code)}"
    return None


def _member_texts(suffix: str) -> Callable[[Iterable[pd.DataFrame]], Iterable[pd.DataFrame]]:
    def read(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, content in zip(b["path"], b["content"]):
                archive = _name(path)
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        for info in zf.infolist():
                            if info.is_dir() or not info.filename.endswith(suffix):
                                continue
                            raw = zf.read(info)
                            bad = _well_formed(raw)
                            rows.append((archive, info.filename, None if bad else raw.decode("utf-8"), bad))
                except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError) as exc:
                    rows.append((archive, None, None, f"unreadable archive: {type(exc).__name__}"))
            yield pd.DataFrame(rows, columns=["archive", "member", "text", "reject_reason"])
    return read


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def list_archive_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per file inside each ZIP archive under ``path``; an unreadable archive
    gives one row with a null member and a reject reason instead."""
    return _archives(spark, path).mapInPandas(_members, MEMBER_SCHEMA)


def archive_member_texts(spark: SparkSession, path: str, suffix: str = ".atom") -> DataFrame:
    """The text of every ``suffix`` file inside each archive; a member that is not
    well-formed XML, or an unreadable archive, has null text and a reject reason."""
    return _archives(spark, path).mapInPandas(_member_texts(suffix), MEMBER_TEXT_SCHEMA)


def entries_from_texts(texts: DataFrame, entry_schema: str | StructType, row_tag: str = "entry",
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Parse every ``<row_tag>`` element of well-formed member texts into a nested row.

    The entries are cut out with a regular expression and each is parsed by
    ``from_xml``, so the parsing runs in the JVM.  Adds the archive and member
    the entry came from (``source_archive``, ``source_member``) and its 0-based
    place in that file.
    """
    opts = {"ignoreSurroundingSpaces": "false", **(options or {})}
    pattern = rf"(?s)<{row_tag}(?:\s[^>]*)?>.*?</{row_tag}>"
    return (texts.where(F.col("reject_reason").isNull())
            .select(F.col("archive").alias("source_archive"), F.col("member").alias("source_member"),
                    F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("entry_in_file", "_xml"))
            .select("source_archive", "source_member", "entry_in_file",
                    F.from_xml("_xml", entry_schema, opts).alias("entry"))
            .select("source_archive", "source_member", "entry_in_file", "entry.*"))


def read_atom_files(spark: SparkSession, path: str, entry_schema: str | StructType,
                    row_tag: str = "entry") -> tuple[DataFrame, DataFrame]:
    """Read landed ATOM XML files into one nested row per ``row_tag`` element.

    A file with any element Spark cannot parse (broken markup, a cut-off
    end) is skipped whole, so a half-read file never reaches the contracts.
    Returns (entries, rejected files with their count of bad elements).
    """
    schema = StructType.fromDDL(entry_schema) if isinstance(entry_schema, str) else entry_schema
    schema = schema.add("_corrupt_record", "string")
    raw = (spark.read.format("xml").option("rowTag", row_tag).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").option("ignoreSurroundingSpaces", "false")
           .schema(schema).load(path)
           .withColumn("source_file", F.col("_metadata.file_path")))
    # Spark refuses a scan that needs the corrupt-record column alone, so the
    # per-file tally also counts (and the filter names) the elements that parsed.
    bad = (raw.groupBy("source_file")
           .agg(F.count("_corrupt_record").alias("bad_elements"),
                F.count(schema.fields[0].name).alias("parsed_elements"))
           .where((F.col("bad_elements") > 0) & (F.col("parsed_elements") >= 0)))
    good = (raw.join(bad.select("source_file"), "source_file", "left_anti")
            .drop("_corrupt_record"))
    return good, bad.withColumn("reject_reason", F.lit("malformed XML"))


def read_json_pages(spark: SparkSession, path: str, record_schema: str | StructType,
                    members: Sequence[str] = ("results", "notices")) -> DataFrame:
    """Records of landed JSON pages: a bare array, or an object holding the array
    under one of ``members``.  Each page is one file read whole; the parse runs
    in the JVM.  Adds the page file and the record's 1-based place in it."""
    schema = StructType.fromDDL(record_schema) if isinstance(record_schema, str) else record_schema
    as_array = F.from_json(F.col("value"), ArrayType(schema))
    wrapped = F.from_json(F.col("value"), StructType([StructField(m, ArrayType(schema)) for m in members]))
    starts_array = F.regexp_like(F.col("value"), F.lit(r"^\s*\["))
    records = F.when(starts_array, as_array).otherwise(F.coalesce(*[wrapped[m] for m in members]))
    pages = spark.read.text(path, wholetext=True).withColumn("page_file", F.col("_metadata.file_path"))
    return (pages.select("page_file", F.posexplode(records).alias("_i", "record"))
            .select("page_file", (F.col("_i") + 1).alias("record_in_page"), "record.*"))


# An empty unquoted cell is null and a quoted empty cell ('""') is empty text, so a
# blank cell and an empty string survive a write and a read.  No cell text is
# taken as a null marker (the NUL character never occurs in a sheet).
CSV_SHEET_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                     "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": ""}


def read_sheet_by_name(spark: SparkSession, sheets: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Rows of CSV sheets whose header names the columns, in any order per sheet.

    Spark takes a CSV header from one file only, so each sheet (a file, or a
    folder of parts sharing one header) is scanned on its own and the scans
    are unioned; a publisher ships a handful of such sheets (one per year),
    and every scan is split across tasks.  ``columns`` maps each wanted
    column to its type; header names match without regard to case, and a
    column a sheet lacks is null.  Cells are read as text and then cast, so a
    bad cell gives null instead of failing the file.
    """
    out = None
    for sheet in sheets:
        raw = spark.read.options(**CSV_SHEET_OPTIONS).option("enforceSchema", "false").csv(sheet)
        by_lower = {c.lower(): c for c in raw.columns}
        cols = []
        for name, dtype in columns.items():
            src = by_lower.get(name.lower())
            value = F.col(f"`{src}`") if src else F.lit(None)
            cols.append(value.try_cast(dtype).alias(name))
        part = raw.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no sheets given")
    return out


def read_sheet_by_position(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of CSV sheets read by column position after one header row.

    The header's own labels are ignored (they vary between editions of a
    sheet); ``columns`` names and types each position in order.
    """
    text_schema = ", ".join(f"`_c{i}` string" for i in range(len(columns)))
    raw = spark.read.options(**CSV_SHEET_OPTIONS).option("enforceSchema", "true").schema(text_schema).csv(path)
    return raw.select(*[F.col(f"_c{i}").try_cast(dtype).alias(name) for i, (name, dtype) in enumerate(columns)])


# --- Excel workbooks (.xlsx) -------------------------------------------------
# A workbook is a ZIP of XML parts.  Python only unzips and cuts each part into
# chunks at element boundaries (no parsing); cells, shared strings and rows are
# then taken apart with Spark's own regular-expression and join operators.

XLSX_PART_SCHEMA = "workbook string, part string, first_index long, text string"
_XLSX_ARROW = pa.schema([("workbook", pa.string()), ("part", pa.string()), ("first_index", pa.int64()), ("text", pa.string())])
_BLOCK = 1 << 20


def _chunks(part: IO[bytes], closing: bytes) -> Iterator[tuple[int, str]]:
    """An XML part in pieces of about a block that end with ``closing``, each with the number of
    such elements before it."""
    held, index = bytearray(), 0
    while block := part.read(_BLOCK):
        searched = max(0, len(held) - len(closing))
        held += block
        end = held.rfind(closing, searched)
        if end >= 0:
            end += len(closing)
            yield index, held[:end].decode("utf-8")
            index += held.count(closing, 0, end)
            del held[:end]
    if held:
        yield index, held.decode("utf-8")


def _xlsx_parts(sheet_part: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut workbooks into chunks.  Each is unzipped twice and never held whole: a damaged one is
    rejected before any of its rows is passed on."""
    elements = {"xl/sharedStrings.xml": ("strings", b"</si>"), sheet_part: ("sheet", b"</row>")}

    def row(*values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _XLSX_ARROW)], schema=_XLSX_ARROW)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content")):
                book = _name(path)
                try:
                    with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                        names = [n for n in elements if n == sheet_part or n in zf.namelist()]
                        for name in names:
                            with zf.open(name) as part:
                                while part.read(_BLOCK):
                                    pass
                        for name in names:
                            kind, closing = elements[name]
                            with zf.open(name) as part:
                                for index, text in _chunks(part, closing):
                                    yield row(book, kind, index, text)
                except (zipfile.BadZipFile, KeyError, OSError, EOFError) as exc:
                    yield row(book, "reject", 0, f"unreadable workbook: {type(exc).__name__}")
    return read


def _xml_text(c: Column) -> Column:
    """XML character references of text nodes undone (ampersand last)."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&#10;", "\n"),
                         ("&#13;", "\r"), ("&#9;", "\t"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _column_number(letters: Column) -> Column:
    """Spreadsheet column letters to a 1-based number (A=1, Z=26, AA=27)."""
    return F.aggregate(F.split(letters, ""), F.lit(0),
                       lambda acc, ch: acc * 26 + F.ascii(ch) - 64)


def xlsx_cells(spark: SparkSession, path: str, sheet_part: str = "xl/worksheets/sheet1.xml") -> DataFrame:
    """One row per filled cell of one sheet of every workbook under ``path``:
    (workbook, row, col, value), values as the text Excel stores (shared
    strings resolved, numbers and serial dates as written)."""
    books = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    parts = books.mapInArrow(_xlsx_parts(sheet_part), XLSX_PART_SCHEMA)
    strings = (parts.where(F.col("part") == "strings")
               .select("workbook", "first_index",
                       F.posexplode(F.regexp_extract_all("text", F.lit(r"(?s)<si>(.*?)</si>"), 1)).alias("_i", "si"))
               .select("workbook", (F.col("first_index") + F.col("_i")).alias("idx"),
                       _xml_text(F.array_join(F.regexp_extract_all("si", F.lit(r"(?s)<t(?:\s[^>]*)?>(.*?)</t>"), 1),
                                              "")).alias("shared")))
    cells = (parts.where(F.col("part") == "sheet")
             .select("workbook", F.explode(F.regexp_extract_all("text", F.lit(r"(?s)<c\b[^>]*?(?:/>|>.*?</c>)"), 0))
                     .alias("cell"))
             .select("workbook",
                     F.regexp_extract("cell", r'\br="[A-Z]+(\d+)"', 1).cast("int").alias("row"),
                     _column_number(F.regexp_extract("cell", r'\br="([A-Z]+)\d+"', 1)).alias("col"),
                     F.regexp_extract("cell", r'\bt="([^"]*)"', 1).alias("t"),
                     F.regexp_extract("cell", r"(?s)<v>(.*?)</v>", 1).alias("v"),
                     F.array_join(F.regexp_extract_all("cell", F.lit(r"(?s)<t(?:\s[^>]*)?>(.*?)</t>"), 1), "")
                     .alias("inline")))
    shared_idx = F.when(F.col("t") == "s", F.col("v").try_cast("long"))
    resolved = (cells.withColumn("idx", shared_idx)
                .join(strings, ["workbook", "idx"], "left")
                .select("workbook", "row", "col",
                        F.when(F.col("t") == "s", F.col("shared"))
                        .when(F.col("t") == "inlineStr", _xml_text(F.col("inline")))
                        .when(F.col("v") != "", _xml_text(F.col("v"))).alias("value")))
    return resolved.where(F.col("value").isNotNull())


def read_xlsx_by_name(spark: SparkSession, path: str, columns: Mapping[str, str],
                      sheet_part: str = "xl/worksheets/sheet1.xml") -> DataFrame:
    """Rows of one sheet of every workbook under ``path``, columns found by the
    header in the sheet's first row (each workbook its own), matched without
    regard to case; cells cast to ``columns``' types, a bad cell null.

    Cells are gathered per row (a row holds one cell per column, so the group
    is bounded by the sheet's width), and each workbook's header is one small
    row joined back by workbook.
    """
    cells = xlsx_cells(spark, path, sheet_part)
    rows = (cells.groupBy("workbook", "row")
            .agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("cells")))
    first = rows.groupBy("workbook").agg(F.min("row").alias("row"))
    header = (rows.join(first, ["workbook", "row"])
              .select("workbook", F.map_from_entries(F.transform(
                  F.map_entries("cells"), lambda e: F.struct(F.lower(F.trim(e["value"])), e["key"])))
                  .alias("header"), F.col("row").alias("header_row")))
    # One header row per workbook: broadcast after a size check, so the rows of a
    # large workbook are not gathered on the workbook key.
    body = rows.join(header, "workbook").where(F.col("row") > F.col("header_row"))
    def typed(cell: Column, dtype: str) -> Column:
        # Excel keeps every number as a double, so a whole number may read '30.0'.
        if dtype in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
            return cell.try_cast("decimal(38,10)").try_cast(dtype)
        return cell.try_cast(dtype)

    out = [typed(F.try_element_at("cells", F.try_element_at("header", F.lit(name.lower()))), dtype).alias(name)
           for name, dtype in columns.items()]
    return body.select(*out)
