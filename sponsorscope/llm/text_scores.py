"""Scores of texts: their probability under the context-mixing model, beside that of their single words.

The word counts behind the second score grow with the corpus, so they are never held in
one place. Each task sums up the words of some megabytes of text as a bag: its distinct
words, and for each text which of them it has. Only distinct words travel: to the
task that adds up the counts of their part of the hash range, and their totals back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from sponsorscope.llm.context_mixing import MixingModel, log_probability, plain
from sponsorscope.llm.shared import sent, stored, tidy
from sponsorscope.llm.words import BETWEEN_SPACES, WordHasher, slices, utf8

# Bytes of text in a bag: so few that the places of most bags' words fit in two bytes.
BAG_BYTES = 1 << 20
REQUESTS = "shard int, bag string, words binary, counts binary"
TOTALS = "shard int, bag string, n int, totals binary, new_words long"


def smallest(values: np.ndarray) -> bytes:
    """``values`` in the smallest unsigned integers that hold them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def integers(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``smallest`` has written."""
    return np.frombuffer(data, f"u{len(data) // n}") if n else np.zeros(0, np.uint8)


def text_bags(docs: DataFrame, model: MixingModel) -> DataFrame:
    """A megabyte of texts a row: ``ids``, ``learned``, ``scores`` and word ``ends`` of each, the place ``at`` of every word among
    the distinct ``words``, and how often texts to learn from have these (``counts``)."""
    known = sent(docs.sparkSession, model)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = known(), WordHasher(BETWEEN_SPACES)
        for batch in batches:
            for part in slices(batch, "text", BAG_BYTES):
                scores = log_probability(model, [plain(t) for t in part.column("text").to_pylist()]) / np.log(10)
                hashes, sizes = hasher(*utf8(part.column("text")))
                words, at = np.unique(hashes, return_inverse=True)
                learned = np.repeat(np.array(part.column("learned").to_pylist(), bool), sizes)
                counts = np.bincount(at[learned], minlength=len(words))
                whole = lambda column: pa.ListArray.from_arrays([0, part.num_rows], column)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]), whole(part.column("id")), whole(part.column("learned")), whole(pa.array(scores)),
                        whole(pa.array(np.cumsum(sizes), pa.int64())),
                        *(pa.array([a], pa.binary()) for a in (smallest(at), words.tobytes(), smallest(counts))),
                        pa.array([pc.sum(part.column("learned")).as_py() or 0], pa.int64()), pa.array([int(counts.sum())], pa.int64()),
                    ],
                    schema.names,
                )

    schema = StructType([
        StructField("bag", StringType()), StructField("ids", ArrayType(docs.schema["id"].dataType)), StructField("learned", ArrayType(BooleanType())),
        StructField("scores", ArrayType(DoubleType())), StructField("ends", ArrayType(LongType())),
        *(StructField(name, BinaryType()) for name in ("at", "words", "counts")), StructField("texts_learned", LongType()), StructField("words_learned", LongType()),
    ])
    return stored(docs.mapInArrow(tidy(fill), schema), "text_bags")


def word_totals(bags: DataFrame) -> DataFrame:
    """For each bag and shard of the hash range, how often texts to learn from have the bag's words there, over all bags.

    ``new_words`` adds up to the number of distinct words that have been learnt. A task
    holds the distinct words and counts of one shard at a time. There are as many shards as
    ``spark.sql.shuffle.partitions`` says.
    """
    shards = int(bags.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
        for batch in batches:
            for bag, words, counts in zip(*(batch.column(n).to_pylist() for n in ("bag", "words", "counts")), strict=True):
                cuts = [0, *np.searchsorted(np.frombuffer(words, np.uint64), edges).tolist(), len(words) // 8]
                width = len(counts) // max(cuts[-1], 1)
                held = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(held, pa.int32()), pa.array([bag] * len(held), pa.string()),
                        pa.array([words[8 * cuts[k] : 8 * cuts[k + 1]] for k in held], pa.binary()),
                        pa.array([counts[width * cuts[k] : width * cuts[k + 1]] for k in held], pa.binary()),
                    ],
                    ["shard", "bag", "words", "counts"],
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    if held and held[0].column("shard")[0] != batch.column("shard")[begin]:
                        yield add_shard(pa.Table.from_batches(held))
                        held = []
                    held.append(batch.slice(begin, end - begin))
        if held:
            yield add_shard(pa.Table.from_batches(held))

    def add_shard(table: pa.Table) -> pa.RecordBatch:
        words = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
        counts = np.concatenate([integers(c, len(w)) for c, w in zip(table.column("counts").to_pylist(), words, strict=True)])
        distinct, at = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.uint64)
        kind = np.uint32 if totals.max() < 1 << 32 else np.uint64
        ends = np.cumsum([len(w) for w in words])
        return pa.RecordBatch.from_arrays(
            [
                table.column("shard").combine_chunks(), table.column("bag").combine_chunks(), pa.array([len(w) for w in words], pa.int32()),
                pa.array([totals[at[end - len(w) : end]].astype(kind).tobytes() for w, end in zip(words, ends.tolist(), strict=True)], pa.binary()),
                pa.array([int(np.count_nonzero(totals))] + [0] * (len(words) - 1), pa.int64()),
            ],
            ["shard", "bag", "n", "totals", "new_words"],
        )

    dealt = bags.select("bag", "words", "counts").mapInArrow(deal, REQUESTS)
    return stored(dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(tidy(add), TOTALS), "word_totals")


def score_texts(docs: DataFrame, model: MixingModel, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learned") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``learn_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text: its words with A-Z
    lower-cased, in order, and its end. ``base_score`` takes the words one by one, with
    add-one frequencies from the rows whose ``learn_col`` is true. The end counts as a
    word. A null text is empty and a null ``learn_col`` false; repeated rows each give a row.
    """
    learned = F.coalesce(F.col(learn_col), F.lit(False))
    bags = text_bags(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learned.alias("learned")), model)
    totals = word_totals(bags)
    ends, words = bags.agg(F.coalesce(F.sum("texts_learned"), F.lit(0)), F.coalesce(F.sum("words_learned"), F.lit(0))).first()
    distinct = (totals.agg(F.sum("new_words")).first()[0] or 0) + (ends > 0)
    id_type = bags.schema["ids"].dataType.elementType

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                totals = batch.column("totals")[k].as_py() or []
                counts = np.concatenate([np.zeros(0, np.uint32), *(integers(part["totals"], part["n"]) for part in totals)])
                stops = np.asarray(batch.column("ends")[k].values)
                at = integers(batch.column("at")[k].as_py(), int(stops[-1]))
                summed = lambda values: np.diff(np.append(0, np.cumsum(values[at]))[np.append(0, stops)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[k].values, batch.column("learned")[k].values, pa.array(np.diff(stops, prepend=0) + 1, pa.int64()),
                        pa.array(summed((counts > 0).astype(np.int64)) + (ends > 0), pa.int64()),
                        pa.array(summed(np.log10(counts.astype(np.float64) + 1)) + np.log10(ends + 1)), batch.column("scores")[k].values,
                    ],
                    [id_col, learn_col, "n_tokens", "n_known", "logs", "score"],
                )

    schema = StructType([
        StructField(id_col, id_type), StructField(learn_col, BooleanType()), StructField("n_tokens", LongType()), StructField("n_known", LongType()),
        StructField("logs", DoubleType()), StructField("score", DoubleType()),
    ])
    answers = totals.groupBy("bag").agg(F.sort_array(F.collect_list(F.struct("shard", "n", "totals"))).alias("totals"))
    rows = bags.select("bag", "ids", "learned", "scores", "ends", "at").join(answers, "bag", "left").mapInArrow(look_up, schema)
    all_words = F.lit(words + ends).cast("long")
    base = F.col("logs") - F.col("n_tokens") * F.log10(all_words + F.lit(distinct + 1))
    return rows.select(id_col, learn_col, "n_tokens", "n_known", all_words.alias("train_tokens"), base.alias("base_score"), "score")
