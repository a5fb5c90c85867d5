"""Probability of texts under a language model that mixes many contexts, bit by bit.

A text is its words with A-Z lower-cased, one blank between them and a line end behind
the last. Each byte is told by a few yes-or-no answers, fewer for frequent bytes. For
each answer, several predictors look up how often it was yes in the training texts
after the same context: the last two, four or six bytes, or the word so far. Contexts are hashed into tables of fixed size. The predictions are mixed in the
logistic domain; how many predictors know their context decides which weights are
used. While a text is read, its own weights follow the errors made so far. The result
is the information in the text, in bits, and so its probability.

Learning is spread over the cluster and covers all training texts. One pass counts pairs of
bytes, which give the questions. Another counts answers, and learns the weights on the way:
each task predicts some text from what it has counted, corrects its weights, and then counts
that text. The model's weights are the mean over all answers of all tasks. What travels are the
counts of the table slots that a task has touched. The merged tables have a fixed size
(``PREDICTORS`` times 2^``SLOT_BITS`` bytes) and are sent to every worker.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.shared import sent, tidy
from sponsorscope.llm.words import slices

SLOT_BITS = 22
ORDERS = (2, 4, 6)
PREDICTORS = len(ORDERS) + 1
# Line ends before each text, so that no context reaches into the text before it.
MARGIN = max(ORDERS)
# Slots per row of a stored table.
SHELF = 1 << 16
# The shelf behind those of the tables, which holds the sums of the mixing weights, in steps of 1 / ``UNIT``.
WEIGHT_SHELF = (PREDICTORS << SLOT_BITS) // SHELF
UNIT = 1 << 16
# Tasks whose counts one later task adds up.
FAN_IN = 512
# Input partitions that one task counts, if there are more than cores: fewer tables travel.
PARTS_PER_COUNT = 4
# Bytes of text that are laid out at once; each takes some sixty bytes of memory.
LAID_BYTES = 1 << 20
# Bytes that are predicted at once, so that all arrays stay in the processor's cache.
STRETCH = 1 << 15
# Bytes after which the weights are corrected in training.
LESSON = 1 << 13
# Bytes of a text after which its weights are corrected.
PIECE = 1 << 12
RATE = 2.0
SCALE = np.float32(1 / 12)
SPREAD = np.uint32(0x9E3779B1)
STEP = 0x01000193


@dataclass
class ByteCode:
    """The answers that tell a byte after another one (256 times the other, plus the byte): ``length`` of ``steps``, from ``first`` on."""

    first: np.ndarray
    length: np.ndarray
    steps: np.ndarray


@dataclass
class MixingModel:
    code: ByteCode
    tables: np.ndarray
    weights: np.ndarray


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8").lower().split()) + b"\n"


def paths(counts: np.ndarray) -> list[list[int]]:
    """The answers that lead to each byte in a prefix code, where frequent bytes need few: twice the question's number, plus the answer."""
    heap = [(int(n) + 1, byte, [byte]) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    found: list[list[int]] = [[] for _ in heap]
    for question in range(254, -1, -1):
        no, yes = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in enumerate((no, yes)):
            for byte in side[2]:
                found[byte].append(2 * question + answer)
        heapq.heappush(heap, (no[0] + yes[0], 511 - question, no[2] + yes[2]))
    return [path[::-1] for path in found]


def byte_pairs(texts: list[bytes]) -> np.ndarray:
    """How often each byte (column) follows each other one (row)."""
    raw = np.frombuffer(b"\n" + b"".join(texts), np.uint8).astype(np.int64)
    return np.bincount(raw[:-1] << 8 | raw[1:], minlength=1 << 16).reshape(256, 256)


def code_for(pairs: np.ndarray) -> ByteCode:
    """A code for each preceding byte, from the counts of ``byte_pairs``; every byte can follow every other."""
    single = pairs.sum(axis=0)
    general = paths(single)
    told = [path for counts in pairs for path in (paths(counts * 256 + single) if counts.any() else general)]
    length = np.array([len(path) for path in told])
    return ByteCode(np.cumsum(length) - length, length, np.array([step for path in told for step in path], np.int64))


def byte_code(texts: list[bytes]) -> ByteCode:
    return code_for(byte_pairs(texts))


class Bytes:
    """Texts laid out behind each other: their bytes, the hash of every context of each byte, and where each text starts."""

    def __init__(self, texts: list[bytes]) -> None:
        margin = b"\n" * MARGIN
        raw = np.frombuffer(margin + margin.join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        at = np.arange(self.ends[-1]) + np.repeat(MARGIN * np.arange(1, len(texts) + 1), sizes)
        self.symbols = raw[at - 1].astype(np.int64) << 8 | raw[at]
        self.contexts = [c[at].astype(np.int64) << 1 for c in self._contexts(raw)]

    @staticmethod
    def _contexts(raw: np.ndarray) -> Iterator[np.ndarray]:
        codes = raw.astype(np.uint32)
        slot = lambda h, k: ((h ^ (h >> np.uint32(15))) * SPREAD + np.uint32(k)) >> np.uint32(32 - SLOT_BITS)
        hashed = np.zeros(len(raw), np.uint32)
        for k in range(1, MARGIN + 1):
            hashed[k:] += (codes[:-k] + np.uint32(1)) * np.uint32(pow(STEP, k, 1 << 32))
            if k in ORDERS:
                yield slot(hashed, k)
        # The word so far: a difference of running sums, moved to where the word starts.
        place = np.arange(len(raw), dtype=np.int32)
        start = np.maximum.accumulate(np.where(np.append(True, raw[:-1] <= 0x20), place, 0))
        powers, inverses = (np.full(len(raw), base, np.uint32) for base in (STEP, pow(STEP, -1, 1 << 32)))
        powers[0] = inverses[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(inverses, out=inverses)
        sums = np.append(np.uint32(0), np.cumsum((codes + np.uint32(1)) * powers, dtype=np.uint32))
        yield slot((sums[:-1] - sums[start]) * inverses[start], 0)


def answers(code: ByteCode, texts: Bytes, at: np.ndarray | slice) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For the bytes at ``at``: the byte that each answer belongs to, its cell in each table (twice the slot, plus the answer), and the answer."""
    symbols = texts.symbols[at]
    length = code.length[symbols]
    owner = np.repeat(np.arange(len(symbols)), length)
    steps = code.steps[np.arange(len(owner)) + (code.first[symbols] - np.cumsum(length) + length)[owner]]
    return owner, [context[at][owner] ^ steps for context in texts.contexts], (steps & 1).astype(np.uint8)


def certainty(counts: np.ndarray) -> np.ndarray:
    """Log odds of yes for pairs of counts (no, yes), in steps of ``SCALE``; 0 for a slot without any."""
    pairs = counts.astype(np.float32) + np.float32(0.1)
    odds = np.log(pairs[..., 1] / pairs[..., 0]) / SCALE
    return np.clip(np.rint(odds, out=odds), -127, 127, out=odds).astype(np.int8)


def known(found: list[np.ndarray]) -> np.ndarray:
    """How many predictors know anything."""
    gate = (found[0] != 0).astype(np.uint8)
    for values in found[1:]:
        gate += values != 0
    return gate


class Lessons:
    """What a task learns: ``counts`` (predictor, slot and answer), and mixing weights by the number of knowing predictors."""

    def __init__(self) -> None:
        self.counts = np.zeros((PREDICTORS, 2 << SLOT_BITS), np.uint32)
        self.weights = np.full((PREDICTORS + 1, PREDICTORS), 1.5 / PREDICTORS, np.float32)
        # For each weight, the answers it was used for, and its sum over them.
        self.sums = np.zeros((PREDICTORS + 1, PREDICTORS, 2), np.int64)

    def learn(self, code: ByteCode, texts: Bytes) -> None:
        """Predict a stretch, correct the weights by the errors, and count its answers."""
        for begin in range(0, len(texts.symbols), LESSON):
            _, cells, bits = answers(code, texts, slice(begin, begin + LESSON))
            # Both counts of a slot are fetched as one integer.
            slots = [table.view(np.uint64)[cell >> 1] for table, cell in zip(self.counts, cells, strict=True)]
            found = [certainty(pairs.view(np.uint32).reshape(-1, 2)) for pairs in slots]
            gate = known(found)
            inputs = np.stack(found) * SCALE
            for g in range(PREDICTORS + 1):
                at = np.flatnonzero(gate == g)
                if len(at):
                    own = inputs.take(at, axis=1)
                    error = bits[at] - 1 / (1 + np.exp(-(self.weights[g] @ own)))
                    self.weights[g] += 0.3 * (own @ error) / len(at) / (np.vdot(own, own) / own.size + 0.1)
                    self.sums[g, :, 0] += len(at)
                    self.sums[g, :, 1] += len(at) * np.round(self.weights[g] * UNIT).astype(np.int64)
            for table, cell in zip(self.counts, cells, strict=True):
                np.add.at(table, cell, np.uint32(1))

    def shelves(self) -> dict[int, np.ndarray]:
        # Sums of negative weights wrap around, here and where they are added up.
        return dict(enumerate(self.counts.reshape(-1, SHELF, 2))) | {WEIGHT_SHELF: self.sums.reshape(-1, 2).view(np.uint64)}


def mean_weights(sums: np.ndarray) -> np.ndarray:
    """The weights from their sums over all tasks; those never used stay as they were at first."""
    used, total = sums[: (PREDICTORS + 1) * PREDICTORS].view(np.int64).T
    mean = np.where(used > 0, total / np.maximum(used, 1) / UNIT, 1.5 / PREDICTORS)
    return mean.astype(np.float32).reshape(PREDICTORS + 1, PREDICTORS)


def log_probability(model: MixingModel, texts: list[bytes]) -> np.ndarray:
    """The natural logarithm of the probability of each text.

    Texts are read a piece at a time, side by side. What the weights got wrong in one
    piece of a text corrects them for its next piece.
    """
    laid = Bytes(texts)
    total = np.zeros(len(texts))
    own = np.zeros((PREDICTORS, len(texts)), np.float32)
    # What each prediction adds to the log odds, by the number of knowing predictors.
    values = np.arange(256, dtype=np.uint8).view(np.int8) * SCALE
    weighted = (model.weights.T[:, :, None] * values).reshape(PREDICTORS, -1).astype(np.float32)
    alive, begin = np.arange(len(texts)), 0
    while len(alive):
        first = 0
        while first < len(alive):
            sizes = np.minimum(laid.ends[alive[first : first + STRETCH // 64]] - laid.starts[alive[first : first + STRETCH // 64]] - begin, PIECE)
            batch = alive[first : first + max(1, int(np.searchsorted(np.cumsum(sizes), STRETCH, side="right")))]
            sizes = sizes[: len(batch)]
            first += len(batch)
            text = np.repeat(np.arange(len(batch)), sizes)
            at = np.arange(len(text)) + (laid.starts[batch] + begin - np.cumsum(sizes) + sizes)[text]
            owner, cells, bits = answers(model.code, laid, at)
            found = [table[cell >> 1] for table, cell in zip(model.tables, cells, strict=True)]
            gate = known(found).astype(np.int64) << 8
            edges = np.searchsorted(text[owner], np.arange(len(batch)))
            answered = np.diff(edges, append=len(owner))
            odds = np.zeros(len(owner), np.float32)
            for k in range(PREDICTORS):
                odds += weighted[k][gate | found[k].view(np.uint8)]
                if begin:
                    odds += own[k, batch].repeat(answered) * found[k]
            sign = bits * np.float32(2) - np.float32(1)
            wrong = np.exp(-sign * odds)
            total[batch] -= np.add.reduceat(np.log1p(wrong), edges, dtype=np.float64)
            if (laid.ends[batch] - laid.starts[batch] > begin + PIECE).any():
                error = sign * wrong / (1 + wrong)
                for k in range(PREDICTORS):
                    own[k, batch] += RATE * SCALE * SCALE * np.add.reduceat(error * found[k], edges) / answered
        begin += PIECE
        alive = alive[laid.ends[alive] - laid.starts[alive] > begin]
    return total


COUNTS = "shelf int, slots binary, kind string, counts binary"


def shelved(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per shelf: its slots that have counts, and these, in the smallest integers that hold them."""
    for shelf, pairs in totals.items():
        slots = np.flatnonzero(pairs.any(axis=1))
        if len(slots):
            kind = np.min_scalar_type(pairs.max())
            row = [[shelf], [slots.astype(np.uint16).tobytes()], [kind.name], [pairs[slots].astype(kind).tobytes()]]
            types = (pa.int32(), pa.binary(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], ["shelf", "slots", "kind", "counts"])


def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all rows of each shelf."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            pairs = totals.setdefault(row["shelf"], np.zeros((SHELF, 2), np.uint64))
            pairs[np.frombuffer(row["slots"], np.uint16)] += np.frombuffer(row["counts"], row["kind"]).reshape(-1, 2)
    yield from shelved(totals)


def train(texts: DataFrame, text_col: str = "text") -> MixingModel:
    """Learn the byte code, the tables and the first mixing weights from all ``texts``.

    Null texts count as empty ones. Without any text, every answer is even odds. The weights
    depend a little on how the texts are dealt over tasks, since each task learns in the order of its own.
    """
    source = texts.select(texts[text_col].alias("text"))
    context = texts.sparkSession.sparkContext

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((256, 256), np.int64)
        for batch in batches:
            for part in slices(batch, "text", LAID_BYTES):
                pairs += byte_pairs([plain(t) for t in part.column("text").to_pylist()])
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(pairs.ravel()[seen], pa.int64())], ["pair", "n"])

    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in source.mapInArrow(tidy(count_pairs), "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    code = code_for(pairs.reshape(256, 256))
    known_code = sent(texts.sparkSession, code)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, lessons = known_code(), Lessons()
        for batch in batches:
            for part in slices(batch, "text", LAID_BYTES):
                lessons.learn(code, Bytes([plain(t) for t in part.column("text").to_pylist()]))
        yield from shelved(lessons.shelves())

    parts = source.rdd.getNumPartitions()
    tasks = min(parts, max(context.defaultParallelism, parts // PARTS_PER_COUNT))
    counted = source.coalesce(tasks).mapInArrow(tidy(count), COUNTS)
    if tasks > FAN_IN:
        group = (F.spark_partition_id() % (tasks // FAN_IN + 1)).alias("group")
        counted = counted.select("*", group).repartition("shelf", "group").drop("group").mapInArrow(added, COUNTS)

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in added(batches):
            row = batch.to_pylist()[0]
            pairs = np.zeros((SHELF, 2), np.uint64)
            pairs[np.frombuffer(row["slots"], np.uint16)] = np.frombuffer(row["counts"], row["kind"]).reshape(-1, 2)
            values = mean_weights(pairs) if row["shelf"] == WEIGHT_SHELF else certainty(pairs)
            yield pa.RecordBatch.from_arrays([batch.column("shelf"), pa.array([values.tobytes()], pa.binary())], ["shelf", "values"])

    tables = np.zeros((WEIGHT_SHELF, SHELF), np.int8)
    weights = mean_weights(np.zeros((SHELF, 2), np.uint64))
    for shelf, values in counted.repartition("shelf").mapInArrow(summed_up, "shelf int, values binary").collect():
        if shelf == WEIGHT_SHELF:
            weights = np.frombuffer(values, np.float32).reshape(weights.shape)
        else:
            tables[shelf] = np.frombuffer(values, np.int8)
    return MixingModel(code, tables.reshape(PREDICTORS, -1), weights)
