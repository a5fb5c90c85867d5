"""Token ids of a corpus in compact files, in order of document id.

Ids are stored by patched frame of reference: blocks of 256 ids, each reduced by
its minimum and packed at the bit width that nine tenths of the block need; the
few larger values keep their low bits in place and their high bits in a list of
exceptions. An index holds the byte at which each block starts, so a reader can
unpack any stretch of ids without the blocks before it.

A file is a Parquet table with one row per segment (some megabytes of text):

* ``segment`` names it, ``first_id`` is its first document id, ``n_ids`` its number of ids
* ``doc_ids`` and ``doc_ends`` list its documents and where the ids of each end
* ``minima``, ``widths``, ``starts`` describe the blocks, ``packed`` holds their bits
* ``exception_at`` and ``exception_high`` are the exceptions, by place in the segment
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from sponsorscope.llm.bpe import encoder, read_tokenizer
from sponsorscope.llm.shared import stored, tidy
from sponsorscope.llm.words import slices

BLOCK = 256
LANES = 8
PACKED_SHARE = 0.9
ARRAYS = {"minima": np.uint32, "widths": np.uint8, "starts": np.uint32, "packed": np.uint32, "exception_at": np.uint32, "exception_high": np.uint32}


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The block arrays of ``ids`` (unsigned, below 2^32)."""
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), mode="edge" if len(ids) else "constant").reshape(-1, BLOCK)
    minima = blocks.min(axis=1, initial=np.uint32(0xFFFFFFFF))
    above = blocks - minima[:, None]
    usual = np.partition(above, int(BLOCK * PACKED_SHARE) - 1, axis=1)[:, int(BLOCK * PACKED_SHARE) - 1]
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    high = (above.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).astype(np.uint32).ravel()
    exceptions = np.flatnonzero(high)
    words = widths.astype(np.int64) * LANES
    starts = np.cumsum(words) - words
    packed = np.zeros(int(words.sum()), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = above[rows].reshape(-1, BLOCK // LANES, LANES).astype(np.uint64) & np.uint64((1 << width) - 1)
        out = np.zeros((len(rows), width + 1, LANES), np.uint64)
        for k in range(BLOCK // LANES):
            word, shift = divmod(k * width, 32)
            moved = values[:, k] << np.uint64(shift)
            out[:, word] |= moved & np.uint64(0xFFFFFFFF)
            out[:, word + 1] |= moved >> np.uint64(32)
        packed[starts[rows][:, None] + np.arange(width * LANES)] = out[:, :width].reshape(len(rows), -1)
    return {
        "minima": minima, "widths": widths, "starts": (starts * 4).astype(np.uint32), "packed": packed,
        "exception_at": exceptions.astype(np.uint32), "exception_high": high[exceptions],
    }


def unpack(arrays: dict[str, np.ndarray], start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to before ``stop``; reads only the blocks that hold them."""
    first, last = start // BLOCK, -(-stop // BLOCK)
    widths, starts = arrays["widths"][first:last], arrays["starts"][first:last].astype(np.int64) // 4
    values = np.zeros((len(widths), BLOCK // LANES, LANES), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        words = arrays["packed"][starts[rows][:, None] + np.arange(width * LANES)].astype(np.uint64).reshape(len(rows), width, LANES)
        words = np.concatenate([words, np.zeros_like(words[:, :1])], axis=1)
        for k in range(BLOCK // LANES):
            word, shift = divmod(k * width, 32)
            both = words[:, word] | (words[:, word + 1] << np.uint64(32))
            values[rows, k] = (both >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    values = values.ravel()
    low, high = np.searchsorted(arrays["exception_at"], (first * BLOCK, last * BLOCK))
    at = arrays["exception_at"][low:high].astype(np.int64)
    values[at - first * BLOCK] |= arrays["exception_high"][low:high].astype(np.uint64) << arrays["widths"][at // BLOCK].astype(np.uint64)
    return (values + np.repeat(arrays["minima"][first:last].astype(np.uint64), BLOCK))[start - first * BLOCK : stop - first * BLOCK].astype(np.uint32)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` to each, write the files in order of id, and return them as a table.

    A null text is empty and gives just the end id. Rows that share an id follow
    each other in order of text; rows with a null id come first. Documents are dealt
    out by ranges of their id, so each file holds one stretch of the order.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    id_type = docs.schema[id_col].dataType

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer.value)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.append(i, end) for i in coder.encode([t or "" for t in part.column("text").to_pylist()])]
                every = np.concatenate(ids)
                arrays = pack(every)
                row = {
                    "segment": uuid.uuid4().hex, "first_id": part.column("id")[0].as_py(), "n_ids": len(every),
                    "doc_ids": part.column("id").to_pylist(), "doc_ends": np.cumsum([len(i) for i in ids]).tolist(),
                } | {name: arrays[name].tobytes() for name in ARRAYS}
                yield pa.RecordBatch.from_pylist([row], schema=layout)

    id_arrow = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    layout = pa.schema(
        [("segment", pa.string()), ("first_id", id_arrow), ("n_ids", pa.int64()), ("doc_ids", pa.list_(id_arrow)), ("doc_ends", pa.list_(pa.int64()))]
        + [(name, pa.binary()) for name in ARRAYS]
    )
    schema = StructType([
        StructField("segment", StringType()), StructField("first_id", id_type), StructField("n_ids", LongType()),
        StructField("doc_ids", ArrayType(id_type)), StructField("doc_ends", ArrayType(LongType())),
        *[StructField(name, BinaryType()) for name in ARRAYS],
    ])
    ordered = (
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return stored(ordered.mapInArrow(tidy(segments), schema), "token_files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document, read back from the files: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    id_type = files.schema["first_id"].dataType
    columns = ["segment", id_col, "within", "n_tokens", "ids_crc32"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                cell = lambda name: batch.column(name)[k]
                arrays = {name: np.frombuffer(cell(name).as_buffer(), kind) for name, kind in ARRAYS.items()}
                ids = unpack(arrays, 0, cell("n_ids").as_py()).astype("<u4")
                ends = np.asarray(cell("doc_ends").values)
                starts = np.append(0, ends[:-1])
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cell("segment").as_py()] * len(ends)), cell("doc_ids").values, pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    columns,
                )

    schema = StructType([
        StructField("segment", StringType()), StructField(id_col, id_type), StructField("within", LongType()),
        StructField("n_tokens", LongType()), StructField("ids_crc32", LongType()),
    ])
    # One small row per segment of some thousand documents goes through this window.
    earlier = Window.orderBy("first_id", "segment").rowsBetween(Window.unboundedPreceding, -1)
    index = files.select("segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return files.mapInArrow(documents, schema).join(index, "segment").select(
        id_col, (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
