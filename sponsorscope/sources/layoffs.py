"""Layoff notices from saved state web pages.

The only Python that runs on executors here is the HTML tokenizer: each task
turns its pages into rows of header and cell texts (stdlib ``html.parser``,
entities decoded). Mapping a state's headers to common fields, parsing dates
and counts, and normalising names are column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sponsorscope.functions.parse import first_integer, parse_date_any
from sponsorscope.functions.text import normalize_employer
from sponsorscope.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Header keyword per field and state: employer, notice date, effective date,
# positions, location. A field takes the first header containing its keyword.
STATE_KEYWORDS: dict[str, tuple[str, str, str, str, str]] = {
    "NY": ("company", "notice date", "effective", "affected", "county"),
    "MA": ("employer", "notice date", "effective", "affected", "location"),
    "DC": ("employer", "notice date", "effective", "affected", "location"),
    "VA": ("employer", "notice", "effective", "employees", "city"),
}
FIELDS = ("employer_raw", "notice_date", "effective_date", "positions_affected", "location")


class _TableReader(HTMLParser):
    """Collects, per table, the header texts and the td texts of each tr."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self._stack: list[dict] = []
        self._row: list[tuple[str, list[str]]] | None = None
        self._cell: list[str] | None = None
        self._cell_tag: str | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append({"headers": [], "rows": []})
        elif not self._stack:
            return
        elif tag == "tr":
            self._close_cell()
            self._row = []
            self._stack[-1]["rows"].append(self._row)
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
                self._stack[-1]["rows"].append(self._row)
            self._cell, self._cell_tag = [], tag

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            self._row = None
        elif tag == "table" and self._stack:
            self._close_cell()
            self._row = None
            self.tables.append(self._stack.pop())

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None and self._stack:
            text = "".join(self._cell).strip()
            self._row.append((self._cell_tag, text))
            if self._cell_tag == "th":
                self._stack[-1]["headers"].append(text.lower())
        self._cell, self._cell_tag = None, None

    def close(self):
        super().close()
        self._close_cell()
        while self._stack:
            self.tables.append(self._stack.pop())


ROW_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("state", StringType()),
        StructField("table_no", IntegerType()),
        StructField("headers", ArrayType(StringType())),
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


def _page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, state, html in zip(pdf["page_id"], pdf["state"], pdf["html"]):
            reader = _TableReader()
            try:
                reader.feed(html or "")
                reader.close()
            except Exception:
                continue
            for t_no, table in enumerate(reader.tables):
                for r_no, row in enumerate(table["rows"]):
                    if r_no == 0:
                        continue
                    tds = [text for tag, text in row if tag == "td"]
                    if tds:
                        out.append((int(page_id), state, t_no, table["headers"], r_no, tds))
        yield pd.DataFrame(out, columns=[f.name for f in ROW_SCHEMA.fields])


def table_rows(pages: DataFrame) -> DataFrame:
    """Data rows of every HTML table of the pages, with the table's lower-cased header texts."""
    return pages.select("page_id", "state", "html").mapInPandas(_page_rows, ROW_SCHEMA)


def extract_layoff_notices(pages: DataFrame, keywords: dict[str, tuple[str, ...]] = STATE_KEYWORDS) -> DataFrame:
    """One notice per data row of a table that has an employer column, for states with keywords."""
    rows = table_rows(pages.filter(F.col("state").isin(*keywords)))
    state = F.col("state")

    def field_index(i: int):
        idx = F.lit(0)
        for st, kws in keywords.items():
            kw = kws[i]
            pos = F.array_position(F.transform("headers", lambda h: h.contains(kw)), True)
            idx = F.when(state == F.lit(st), pos).otherwise(idx)
        return idx

    with_idx = rows.select("*", *[field_index(i).alias(f"i{i}") for i in range(len(FIELDS))])
    kept = with_idx.filter(F.col("i0") > 0)

    def cell(i: int):
        return F.when(F.col(f"i{i}") > 0, F.try_element_at("cells", F.col(f"i{i}").cast("int")))

    return kept.select(
        "page_id",
        "state",
        cell(0).alias("employer_raw"),
        parse_date_any(cell(1)).alias("notice_date"),
        parse_date_any(cell(2)).alias("effective_date"),
        first_integer(cell(3)).alias("positions_affected"),
        cell(4).alias("location"),
        normalize_employer(cell(0)).alias("employer_norm"),
    )
