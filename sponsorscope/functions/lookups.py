"""Small curated lists used as literals inside expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest curated list turned into a literal of the plan.
MAX_LITERAL_ENTRIES = 10_000


def bounded_values(df: DataFrame, column: str, limit: int = MAX_LITERAL_ENTRIES) -> list:
    """Distinct values of a curated list, refusing lists longer than ``limit``."""
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"curated list in column {column!r} has more than {limit} entries")
    return sorted((r[0] for r in rows if r[0] is not None), key=str)


def watchlist_entries(watchlists: DataFrame, list_name: str, limit: int = MAX_LITERAL_ENTRIES) -> list[str]:
    """Entries of one watchlist, as written."""
    return bounded_values(watchlists.filter(F.col("list_name") == F.lit(list_name)), "entry", limit)


def contains_any(text: Column, needles: list[str]) -> Column:
    """True if any needle occurs in ``text`` as a case-sensitive substring; false on null text."""
    if not needles:
        return F.lit(False)
    arr = F.array(*[F.lit(n) for n in needles])
    return F.coalesce(F.exists(arr, lambda n: F.instr(text, n) > 0), F.lit(False))


def weight_of(key: Column, weights: tuple[tuple[str, float], ...]) -> Column:
    """Weight of a code from a literal map; unlisted or null codes weigh 0."""
    if not weights:
        return F.lit(0.0)
    m = F.create_map(*[x for k, w in weights for x in (F.lit(k), F.lit(float(w)))])
    return F.coalesce(F.try_element_at(m, key), F.lit(0.0))
