"""Near-duplicate documents by word shingles.

Two documents are linked if they share at least three quarters of their distinct
five-word shingles. The steps:

1. One-permutation hashing gives each document a signature: its shingle hashes
   fall into 128 bins, each bin keeps its smallest, and an empty bin borrows from
   the first filled one of a fixed random order of its own (optimal
   densification). Documents with equal shingle sets form a class; one of them
   stands for all.
2. Signatures are cut into 32 bands of four bins. Classes that agree in a band meet
   in a bucket. At the threshold, a pair misses all buckets with a chance of five in a million.
3. A document whose shingles are largely found nowhere else among the candidates
   cannot reach the threshold with any of them, and leaves.
4. In each bucket, one hub is paired with every other member, so a bucket of n
   documents gives n - 1 pairs. Pairs are confirmed on the full texts.
5. Where a bucket still holds documents of different components, those outside the
   hub's component look for partners by their rarest shingles, which finds every
   document alike enough. So no link between components is lost to the stars.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from sponsorscope.llm.components import connected_components
from sponsorscope.llm.shared import stored, tidy, with_keys
from sponsorscope.llm.words import BETWEEN_SPACES, STEP, WordHasher, mixed, shingles, slices, utf8

SHINGLE = 5
BINS = 128
BAND_BINS = 4
# Percent of common shingles from which two documents are linked.
THRESHOLD = 75


def shingle_sets(hasher: WordHasher, column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    hashes, per_text = shingles(*hasher(*utf8(column)), SHINGLE)
    ends = np.cumsum(per_text)
    for a, b in zip((ends - per_text).tolist(), ends.tolist(), strict=True):
        yield np.unique(hashes[a:b])


def probe_orders() -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled one."""
    ranks = mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)
    return np.argsort(ranks, axis=1)


def signature(hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin (its top bits), empty bins filled by densification; ``hashes`` ascend."""
    shift = np.uint64(64 - (BINS.bit_length() - 1))
    at = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << shift)
    values = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & ((values >> shift) == np.arange(BINS, dtype=np.uint64))
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    source[empty] = probes[empty, np.argmax(filled[probes[empty]], axis=1)]
    return values[source]


def band_keys(values: np.ndarray) -> np.ndarray:
    bands = values.reshape(-1, BAND_BINS)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = keys * STEP + bands[:, k]
    return mixed(keys).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the shingle set and its ``bands``; the last two are null for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, probes = WordHasher(BETWEEN_SPACES), probe_orders()
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, bands = [], [], []
                for found in shingle_sets(hasher, part.column("text")):
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    bands.append(band_keys(signature(found, probes)) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "digest", "bands"],
                )

    schema = StructType([
        docs.schema["id"], StructField("n_shingles", LongType()), StructField("digest", BinaryType()), StructField("bands", ArrayType(LongType())),
    ])
    return docs.mapInArrow(tidy(sign), schema)


def shingle_table(texts: DataFrame) -> DataFrame:
    """One row per text and distinct shingle: ``id``, ``n_shingles`` of the text, ``shingle``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BETWEEN_SPACES)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [s.view(np.int64) for s in shingle_sets(hasher, part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    schema = StructType([texts.schema["id"], StructField("shingles", ArrayType(LongType()))])
    return texts.mapInArrow(tidy(spread), schema).select(
        "id", F.size("shingles").cast("long").alias("n_shingles"), F.explode("shingles").alias("shingle")
    )


def unshared_counts(table: DataFrame) -> DataFrame:
    """``id`` and ``alone``: how many of its shingles no other text has (texts without any are left out)."""
    owners = table.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    return owners.where(F.col("id") == F.col("last")).groupBy("id").agg(F.count("*").alias("alone"))


def pairs_by_rare_shingles(probes: DataFrame, table: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that hold every text of ``table`` alike enough to a probe of another component.

    ``groups`` gives the ``component`` of an ``id``; a text outside ``groups`` is its own.

    Two sets with enough in common meet in one of the rarest shingles of both: the
    first that they share, with the rarest first, has all the others behind it in each set.
    How many of a set's rarest can be that one depends on the size of the other set, so each
    carries the largest size for which it counts. A passage that thousands of texts share ranks
    behind what sets each of them apart, and brings together only texts that hold little else.
    """
    frequency = stored(table.groupBy("shingle").agg(F.count("*").alias("texts")).where(F.col("texts") > 1), "shared_shingles")
    text = Window.partitionBy("id")
    # Shingles that no other text has are the rarest; they are counted, not looked up.
    rank = F.col("n_shingles") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "shingle"))
    reach = (100 + THRESHOLD) * (F.col("n_shingles") - F.col("rank") + 1) / THRESHOLD - F.col("n_shingles")
    ranked = table.join(frequency, "shingle").withColumn("rank", rank).withColumn("largest", reach)
    rare = ranked.where(100 * F.col("largest") >= THRESHOLD * F.col("n_shingles")).join(groups, "id", "left")
    others = stored(rare.select("id", F.coalesce("component", "id").alias("component"), "shingle", "n_shingles", "largest"), "rare_shingles")
    own = others.join(probes, "id", "left_semi").select(
        "shingle", F.col("id").alias("probe"), F.col("component").alias("own"), F.col("n_shingles").alias("size"), F.col("largest").alias("reach")
    )
    alike = (F.col("n_shingles") <= F.col("reach")) & (F.col("size") <= F.col("largest"))
    met = own.join(others, "shingle").where(alike & (F.col("component") != F.col("own")))
    return met.select(F.least("probe", "id").alias("a"), F.greatest("probe", "id").alias("b")).distinct()


def can_reach(shared_a: Column, n_a: Column, shared_b: Column, n_b: Column) -> Column:
    """Whether two sets could be alike enough, if all that the smaller side shares with anyone were common to both."""
    return (100 + THRESHOLD) * F.least(shared_a, shared_b) >= THRESHOLD * (n_a + n_b)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BETWEEN_SPACES)
        for batch in batches:
            for part in slices(batch, "text_b"):
                # Pairs arrive sorted by hub, so each hub's text is taken apart once per run of rows.
                hubs = part.column("text_a").dictionary_encode()
                sets = list(shingle_sets(hasher, hubs.dictionary))
                alike = []
                for hub, other in zip(hubs.indices.to_pylist(), shingle_sets(hasher, part.column("text_b")), strict=True):
                    common = len(np.intersect1d(sets[hub], other, assume_unique=True))
                    alike.append(100 * common >= THRESHOLD * (len(sets[hub]) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(tidy(compare), pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but ASCII white space, with A-Z equal to a-z. A text
    of one to four words is one shingle; a null text or one without words has none
    and is linked with nothing. ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document that has it. Rows that share an id count as
    one document. A row with a null id is linked with nothing and kept.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(source), "signatures")
    known = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    classes = known.groupBy("digest").agg(F.min("id").alias("rep"), F.max("id").alias("last"))
    copies = stored(classes.where(F.col("rep") < F.col("last")).select("digest", "rep"), "copies")

    spare = known.join(copies, "digest").where(F.col("id") != F.col("rep")).select("id")
    seats = known.join(spare, "id", "left_anti").select("id", "n_shingles", F.explode("bands").alias("bucket"))
    full = seats.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where(F.col("low") < F.col("high"))
    seated = stored(with_keys(seats, stored(full, "shared_buckets"), "bucket").distinct(), "buckets")

    candidates = stored(seated.select("id").distinct(), "candidates")
    texts = stored(with_keys(source, candidates, "id").dropDuplicates(["id"]), "candidate_texts")
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    table = stored(shingle_table(texts), "candidate_shingles")
    hopeful = stored(
        seated.join(unshared_counts(table), "id", "left").withColumn("shared", shared).drop("alone")
        .where(100 * F.col("shared") >= THRESHOLD * F.col("n_shingles")),
        "seats",
    )
    # The hub is the member with the least text of its own: copies were most likely made from it.
    best = F.min(F.struct((1 - F.col("shared") / F.col("n_shingles")).alias("own"), "id", "shared", "n_shingles"))
    hubs = stored(hopeful.groupBy("bucket").agg(best.alias("hub")), "hubs")
    stars = hopeful.join(hubs, "bucket").where(
        (F.col("id") != F.col("hub.id")) & can_reach(F.col("shared"), F.col("n_shingles"), F.col("hub.shared"), F.col("hub.n_shingles"))
    )
    links = stored(confirmed(stars.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), texts), "star_links")

    groups = connected_components(links)
    placed = hopeful.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = F.min_by("component", F.struct(1 - F.col("shared") / F.col("n_shingles"), "id")).alias("main")
    torn = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), main)
    outside = placed.join(stored(torn.where(F.col("low") < F.col("high")), "torn_buckets"), "bucket").where(F.col("component") != F.col("main"))
    probes = stored(outside.select("id").distinct(), "outsiders")
    left = stored(hopeful.select("id").distinct(), "hopeful")
    rest = pairs_by_rare_shingles(probes, with_keys(table, left, "id"), groups)
    more = stored(confirmed(rest, texts), "other_links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    component = F.coalesce("component", "rep")
    return (
        signed.select("id", "n_shingles", "digest").join(copies, "digest", "left")
        .withColumn("rep", F.when(F.col("id").isNotNull(), F.coalesce("rep", "id")))
        .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
    )
