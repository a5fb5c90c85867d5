"""Landed files: spreadsheets, zip archives and fingerprints.

Spreadsheet and archive files cannot be split, so they are read one file per
row of a ``binaryFile`` scan and decoded inside ``mapInPandas`` with the
standard library (``zipfile`` and ``xml.etree``): parallelism is across files.
Everything after decoding (header location, column binding, filters) is
DataFrame work.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sponsorscope.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

ROWS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_REL)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def read_first_sheet(data: bytes) -> Iterator[tuple[int, list[str]]]:
    """Rows of the first sheet as text cells; blank or missing cells are ''."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet_name(z)) as sheet:
            row_no, cells = None, {}
            for event, el in ElementTree.iterparse(sheet, events=("end",)):
                tag = el.tag.rsplit("}", 1)[-1]
                if tag == "c":
                    kind = el.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = el.find("m:v", _NS)
                        text = "" if v is None or v.text is None else v.text
                        if kind == "s" and text:
                            text = shared[int(text)]
                    cells[_column_index(el.get("r"))] = text
                elif tag == "row":
                    row_no = int(el.get("r")) - 1
                    width = max(cells) + 1 if cells else 0
                    yield row_no, [cells.get(i, "") for i in range(width)]
                    cells = {}
                    el.clear()


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for row_no, cells in read_first_sheet(bytes(content)):
                out.append((path, row_no, cells))
        yield pd.DataFrame(out, columns=["path", "row_no", "cells"])


def scan_workbooks(spark: SparkSession, path_glob: str) -> DataFrame:
    """First sheet of every workbook matching ``path_glob``: ``path, row_no, cells``."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(_decode_workbooks, ROWS_SCHEMA)


MEMBER_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


def choose_member(names: list[str], suffix: str, prefer: tuple[str, ...]) -> str | None:
    """First member with the suffix whose lower-cased name has a preferred word, else the first with the suffix."""
    candidates = [n for n in names if n.lower().endswith(suffix.lower())]
    for n in candidates:
        if any(word in n.lower() for word in prefer):
            return n
    return candidates[0] if candidates else None


def _text_rows(data: bytes, suffix: str) -> Iterator[list[str]]:
    if suffix.lower() == ".xlsx":
        for _, cells in read_first_sheet(data):
            yield cells
        return
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    yield from csv.reader(io.StringIO(text))


def scan_archives(spark: SparkSession, path_glob: str, suffix: str, prefer: tuple[str, ...] = ("msa", "metro")) -> DataFrame:
    """One member per zip archive, chosen by suffix and preferred words, read as text rows.

    An archive without a member of the suffix is an error naming the archive.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    member = choose_member(z.namelist(), suffix, prefer)
                    if member is None:
                        raise ValueError(f"{path}: no member ending in {suffix}")
                    data = z.read(member)
                for i, cells in enumerate(_text_rows(data, suffix)):
                    out.append((path, member, i, cells))
            yield pd.DataFrame(out, columns=["path", "member", "row_no", "cells"])

    return files.mapInPandas(decode, MEMBER_SCHEMA)


def locate_header(rows: DataFrame, marker: str = "CBSA", offsets: tuple[int, ...] = (2, 1, 3, 4)) -> DataFrame:
    """Rows below each file's real header: ``path, row_no, header, cells``.

    The header is the first of the candidate row offsets (in the given order)
    with a cell containing ``marker`` in any case; without one, the first offset.
    """
    order = F.array(*[F.lit(o) for o in offsets])
    hit = F.exists("cells", lambda c: F.upper(c).contains(marker.upper()))
    candidates = rows.filter(F.col("row_no").isin(*offsets) & hit).select(
        "path", "row_no", F.array_position(order, F.col("row_no")).alias("priority")
    )
    chosen = candidates.groupBy("path").agg(F.min_by("row_no", "priority").alias("header_row"))
    paths = rows.select("path").distinct()
    header_at = paths.join(chosen, "path", "left").select(
        "path", F.coalesce("header_row", F.lit(offsets[0])).alias("header_row")
    )
    headers = rows.join(header_at, "path").filter(F.col("row_no") == F.col("header_row")).select(
        "path", F.col("cells").alias("header")
    )
    body = rows.join(header_at, "path").filter(F.col("row_no") > F.col("header_row"))
    return body.join(headers, "path", "left").select("path", "row_no", "header", "cells")


# Metro-county delineation columns, bound by header prefix.
METRO_COUNTY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("cbsa_code", "CBSA Code"),
    ("cbsa_name", "CBSA Title"),
    ("cbsa_type", "Metropolitan/Micropolitan"),
    ("state_fips", "FIPS State"),
    ("county_fips", "FIPS County"),
    ("county_name", "County/County Equivalent"),
    ("state_name", "State Name"),
)


def _by_prefix(prefix: str) -> Column:
    idx = F.array_position(F.transform("header", lambda h: F.startswith(h, F.lit(prefix))), True)
    return F.when(idx > 0, F.try_element_at("cells", idx.cast("int")))


def stage_metro_counties(located: DataFrame) -> DataFrame:
    """Seven delineation columns by header prefix; rows with an empty metro code dropped."""
    staged = located.select(*[_by_prefix(prefix).alias(name) for name, prefix in METRO_COUNTY_PREFIXES])
    return staged.filter(F.length(F.trim(F.coalesce("cbsa_code", F.lit("")))) > 0)


def source_manifest(spark: SparkSession, path_glob: str, ingested_at) -> DataFrame:
    """Fingerprint of every landed file: name, location, SHA-256, size, modification and ingest time."""
    files = spark.read.format("binaryFile").load(path_glob)
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("path").alias("location"),
        F.sha2("content", 256).alias("sha256"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("fetched_at"),
    )
