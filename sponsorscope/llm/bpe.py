"""Byte-level BPE encoding that encodes repeated text once, and decoding.

A tokenizer is a JSON file of the ``tokenizers`` library with a byte-level BPE
model and the usual byte-level split (``use_regex``). Ids equal those of its
``encode(text, add_special_tokens=False)``.

Two kinds of reuse, both bounded in memory and kept by each worker process:

* Chunks. A rolling hash over the last bytes decides where a text is cut, so a
  passage that several documents share is cut at the same places in each of them
  and its chunks are encoded once. A cut may fall inside a token; the joins are
  repaired by encoding a stretch around them again, wider and wider until both
  of its ends agree with the chunks' own ids.
* Words. The split never joins a non-blank with a blank behind it, so the ids of
  a blank and the word after it do not depend on their neighbours.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from sponsorscope.llm.shared import release_memory, tidy, worker_state
from sponsorscope.llm.words import slices

# Words and text openings that a worker process remembers; longer ones than MAX_WORD_CHARS are not kept.
MAX_WORDS = 300_000
MAX_WORD_CHARS = 64
MAX_OPENINGS = 20_000
MAX_CHUNK_IDS = 8_000_000
GROUP_CHARS = 5_000
# Bytes of text whose words, chunks and ids are in memory at once.
ENCODED_BYTES = 1 << 20
WINDOW = 8
CUT_MASK = np.uint32(0x3FF)
BLANK_RUN = re.compile(r"\s\s")
COMMON_RUNS = ("  ", "\n\n", " \n", "\n ")
RARE_BLANK = re.compile(r"[^\S \n]")
BLANK_START = re.compile(r"(?<=\S)(?=\s)")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def vocabulary(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for; those of special tokens are their names."""
    parsed, alphabet = json.loads(tokenizer_json), byte_alphabet()
    pieces = {i: bytes(alphabet[c] for c in token) for token, i in parsed["model"]["vocab"].items() if all(c in alphabet for c in token)}
    pieces |= {token["id"]: token["content"].encode("utf-8") for token in parsed["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def has_blank_run(text: str) -> bool:
    """Whether two blanks follow each other; looks for the common ones first, which is much faster."""
    return any(run in text for run in COMMON_RUNS) or bool(RARE_BLANK.search(text) and BLANK_RUN.search(text))


class Encoder:
    """Encodes and decodes texts with one tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = vocabulary(tokenizer_json)
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        added = self.tokenizer.get_added_tokens_decoder()
        self.opens_word = np.array([p[:1] in (b" ", b"\n") and i not in added for i, p in enumerate(self.pieces)])
        self.words: dict[str, bytes] = {}
        self.openings: dict[str, bytes] = {}
        self.chunks: dict[bytes, np.ndarray] = {}
        self.chunk_ids = 0

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word with the blank before it, all found by one call of the tokenizer."""
        if not words:
            return {}
        ids = self._plain("".join([w if w[0] == "\n" else " " + w for w in words]))
        starts = np.flatnonzero(self.opens_word[ids])
        ends = np.append(starts[1:], len(ids)) * 4
        raw = ids.tobytes()
        return {w: raw[a:b] for w, a, b in zip(words, (starts * 4).tolist(), ends.tolist(), strict=True)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, a few texts at a time, so that their words stay in the processor's cache."""
        out, start = [], 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) <= GROUP_CHARS:
                size += len(texts[stop])
                stop += 1
            out += self._encode_group(texts[start:stop])
            start = stop
        return out

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        """New words of all texts go to the tokenizer together; runs of blanks go there as they are."""
        plain = [k for k, text in enumerate(texts) if not has_blank_run(text)]
        split = {k: texts[k].replace("\n", " \n").split(" ") for k in plain}
        found = {k: list(map(self.words.get, words)) for k, words in split.items()}
        gaps = {k: [i for i, ids in enumerate(row) if ids is None and (i or not row)] for k, row in found.items() if None in row}
        learned = self._learn(list({split[k][i]: None for k, gap in gaps.items() for i in gap if split[k][i]}))
        learned[""] = self._plain(" ").tobytes()
        for k, gap in gaps.items():
            for i in gap:
                found[k][i] = learned[split[k][i]]
        if len(self.words) < MAX_WORDS:
            self.words.update((w, ids) for w, ids in learned.items() if len(w) <= MAX_WORD_CHARS)
        for k, words in split.items():
            found[k][0] = self._opening(words[0])
        return [
            np.frombuffer(b"".join(found[k]), np.uint32) if k in found else self._with_blank_runs(text)
            for k, text in enumerate(texts)
        ]

    def _opening(self, word: str) -> bytes:
        """The ids of a text's first word, which has no blank before it."""
        ids = self.openings.get(word)
        if ids is None:
            ids = self._plain(word).tobytes()
            if len(self.openings) < MAX_OPENINGS and len(word) <= MAX_WORD_CHARS:
                self.openings[word] = ids
        return ids

    def _with_blank_runs(self, text: str) -> np.ndarray:
        parts = list(self._around_blank_runs(text))
        calm = [k for k, part in enumerate(parts) if not has_blank_run(part)]
        ids = dict(zip(calm, self.encode([parts[k] for k in calm]), strict=True)) if len(text) > 64 else {}
        return np.concatenate([ids[k] if k in ids else self._plain(part) for k, part in enumerate(parts)])

    @staticmethod
    def _around_blank_runs(text: str) -> Iterator[str]:
        """Cut ``text`` before every run of blanks and before the next blank behind its word."""
        at = 0
        for run in re.finditer(r"\s\s+\S*", text):
            if run.start() > at:
                yield text[at : run.start()]
            yield run.group()
            at = run.end()
        if at < len(text):
            yield text[at:]

    def _cuts(self, data: np.ndarray) -> list[int]:
        """Positions where the hash of the last bytes ends a chunk, never inside a character."""
        rolling = np.zeros(max(len(data) - WINDOW, 0), np.uint32)
        for k in range(WINDOW):
            rolling = rolling * np.uint32(0x01000193) + data[k : k + len(rolling)]
        rolling ^= rolling >> np.uint32(15)
        cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + WINDOW
        return cuts[(data[cuts] & 0xC0) != 0x80].tolist()

    def encode_shared(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, from chunks that are encoded once for all texts that hold them.

        What the texts before these needed for a while is returned first; else it adds up over a task to
        a third of the process.
        """
        release_memory()
        if self.chunk_ids > MAX_CHUNK_IDS:
            self.chunks.clear()
            self.chunk_ids = 0
        cut, new = [], {}
        for text in texts:
            raw = text.encode("utf-8")
            bounds = [0, *self._cuts(np.frombuffer(raw, np.uint8)), len(raw)]
            keys = []
            for begin, end in zip(bounds, bounds[1:]):
                keys.append(key := hashlib.blake2b(raw[begin:end], digest_size=16).digest())
                if key not in self.chunks and key not in new:
                    new[key] = raw[begin:end].decode("utf-8")
            cut.append((raw, bounds, keys))
        for key, ids in zip(new, self.encode(list(new.values())), strict=True):
            self.chunks[key] = ids.astype(np.uint16) if len(self.pieces) <= 1 << 16 else ids
            self.chunk_ids += len(ids)
        return [self._joined(raw, bounds, [self.chunks[k] for k in keys]) for raw, bounds, keys in cut]

    def _joined(self, raw: bytes, bounds: list[int], parts: list[np.ndarray]) -> np.ndarray:
        """Chunk ids put together; around each join they are replaced by those of the text itself."""
        ids = np.concatenate(parts).astype(np.uint32)
        ends = np.cumsum(self.lengths[ids])
        out: list[np.ndarray] = []
        done = 0  # bytes of the text whose ids are in out
        for join in bounds[1:-1]:
            if join <= done:
                continue
            reach = 16
            while True:
                left = self._blank_before(raw, max(done, join - reach), done)
                right = self._blank_after(raw, join + reach)
                again = self._plain(raw[left:right].decode("utf-8"))
                a = int(np.searchsorted(ends, left, side="right"))
                b = int(np.searchsorted(ends, right, side="right"))
                whole = left == done and right == len(raw)
                if whole or self._agrees(ids, ends, again, a, b, left, right, done, len(raw)):
                    break
                reach *= 4
            out += [ids[int(np.searchsorted(ends, done, side="right")) : a], again]
            done = right
        out.append(ids[int(np.searchsorted(ends, done, side="right")) :])
        return np.concatenate(out)

    @staticmethod
    def _blank_before(raw: bytes, at: int, floor: int) -> int:
        """The last blank at or before ``at`` that follows a non-blank, or ``floor``."""
        while (at := raw.rfind(b" ", floor + 1, at + 1)) > 0:
            if raw[at - 1] > 0x20 and raw[at - 1] < 0x80:
                return at
            at -= 1
        return floor

    @staticmethod
    def _blank_after(raw: bytes, at: int) -> int:
        """The first blank from ``at`` on that follows a non-blank, or the end."""
        while (at := raw.find(b" ", at)) > 0:
            if raw[at - 1] > 0x20 and raw[at - 1] < 0x80:
                return at
            at += 1
        return len(raw)

    def _agrees(self, ids, ends, again, a, b, left, right, done, size) -> bool:
        """Whether the stretch starts and ends between tokens of the chunks, with the chunks' first and last ids."""
        on_left = left == done or (a > 0 and ends[a - 1] == left and again[0] == ids[a])
        on_right = right == size or (b > 0 and ends[b - 1] == right and again[-1] == ids[b - 1])
        return bool(on_left and on_right)


def decode(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of ``ids``, special tokens included; broken characters become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer, with all that it has already encoded."""
    name = "encoder_" + hashlib.sha256(tokenizer_json.encode()).hexdigest()
    return worker_state(name, lambda: Encoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every row.

    A null text encodes as an empty one, to no ids. Repeated rows, and rows with
    a null id, each give a row. Nothing is shuffled.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer.value)
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                ids = coder.encode_shared([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    [id_col, "n_tokens", "ids"],
                )

    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), StructField("n_tokens", LongType()), StructField("ids", BinaryType()),
    ])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(tidy(encode), schema)


def token_digests(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """SHA-256 of each document's ids, written in decimal with commas, and of the text decoded from them."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary(read_tokenizer(tokenizer_path)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sent.value
        decimal = [b"%d" % i for i in range(len(pieces))]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            ids = [np.frombuffer(raw.as_py(), np.uint32) for raw in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col), batch.column("n_tokens"),
                    pa.array([sha(b",".join(map(decimal.__getitem__, i.tolist()))) for i in ids], pa.string()),
                    pa.array([sha(decode(i, pieces).encode("utf-8")) for i in ids], pa.string()),
                ],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = StructType([*encoded.schema.fields[:2], StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return encoded.select(id_col, "n_tokens", "ids").mapInArrow(tidy(digest), schema)
