"""Fingerprints of texts: bottom-k sketches of their word shingles.

A fingerprint keeps the ``SIZE`` smallest distinct 48-bit hashes of a text's
five-word shingles, written in base 64, eight characters each, in ascending
order. Fingerprints of parts merge into the fingerprint of the whole, and two
of them estimate how alike their texts are, how much of one lies in the other,
and how many distinct shingles a text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sponsorscope.llm.words import BETWEEN_SPACES, WordHasher, shingles, slices, utf8

SIZE = 128
SHINGLE = 5
HASH_BITS = 48


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The ``SIZE`` smallest distinct hashes, ascending."""
    if len(hashes) > 8 * SIZE:
        # Repeats may fill the first cut; then all hashes are sorted.
        few = np.unique(np.partition(hashes, 4 * SIZE)[: 4 * SIZE])
        if len(few) >= SIZE:
            return few[:SIZE]
    return np.unique(hashes)[:SIZE]


def written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode("ascii")


def fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column of ``columns`` (text column: new column).

    Words are runs of anything but ASCII white space, A-Z equal to a-z; a text of
    one to four words is one shingle. A null text, or one without words, has the
    empty fingerprint. The text columns are dropped; columns that bear the name of
    a new one are replaced.
    """
    rest = [c for c in docs.columns if c not in {*columns, *columns.values()}]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BETWEEN_SPACES)

        def of(part: pa.RecordBatch, column: str) -> list[str]:
            words, counts = hasher(*utf8(part.column(column)))
            hashes, per_text = shingles(words, counts, SHINGLE)
            ends = np.cumsum(per_text)
            hashes = hashes >> np.uint64(64 - HASH_BITS)
            return [written(smallest(hashes[a:b])) for a, b in zip((ends - per_text).tolist(), ends.tolist(), strict=True)]

        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                found = [pa.array(of(part, c), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *found], [*rest, *columns.values()])

    schema = StructType([*docs.select(*rest).schema.fields, *(StructField(c, StringType()) for c in columns.values())])
    return docs.select(*rest, *columns).mapInArrow(sketch, schema)


def hashes_of(fingerprint: Column) -> Column:
    """The hashes of a fingerprint as an array of eight-character strings."""
    return F.when(F.length(fingerprint) > 0, F.regexp_extract_all(fingerprint, F.lit(r"(.{8})"))).otherwise(F.array().cast("array<string>"))


def merged(hashes: Column) -> Column:
    """The hashes that stay when several hash arrays are put together: the smallest ``SIZE`` distinct ones."""
    # Base 64 does not sort like the bytes it stands for; the decoded bytes do.
    return F.slice(F.array_sort(F.transform(F.array_distinct(hashes), lambda h: F.unbase64(h))), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two fingerprints: 1 for equal ones, 0 if just one is empty."""
    left, right = hashes_of(a), hashes_of(b)
    union = merged(F.concat(left, right))
    both = F.transform(F.array_intersect(left, right), lambda h: F.unbase64(h))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(union, both)) / F.size(union))


def distinct_shingles(fingerprint: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    last = F.conv(F.hex(F.unbase64(F.right(fingerprint, F.lit(8)))), 16, 10).cast("double")
    n = F.length(fingerprint) / 8
    return F.when(n < SIZE, n).otherwise((SIZE - 1) * 2.0**HASH_BITS / last)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, between 0 and 1; 0 if ``a`` is empty."""
    alike, n_a, n_b = resemblance(a, b), distinct_shingles(a), distinct_shingles(b)
    return F.when(n_a > 0, F.least(F.lit(1.0), alike * (n_a + n_b) / (1 + alike) / n_a)).otherwise(0.0)
