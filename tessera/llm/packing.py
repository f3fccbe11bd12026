"""Packing of tokenized documents into sequences, neighbours along a space-filling curve.

A document becomes a point: its token ids are hashed to signed axes and summed,
and the direction of that sum is its place in a space of few dimensions. The
place's index on a Hilbert curve is the sort key, so documents with alike words
come to lie in one stretch, and each sequence is filled from one stretch of
the curve. Documents are cut where a sequence is full. The last tokens of each
sorted partition form sequences whose lengths are powers of two, which need no
padding.

A null text is empty: its only token is the end token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import forget, persisted, raw_texts, release, remembered, struct

DIMENSIONS, BITS = 4, 8
#: Words that a Python worker remembers, at most twice over, if the caller doesn't say otherwise; about 200 MB in all.
WORDS_REMEMBERED = 600_000
DOCS_AT_ONCE, WORDS_AT_ONCE = 256, 2048
#: Tokens of one stretch of the curve, which one task packs.
TOKENS_PER_RANGE = 1 << 22
#: A control character that is a token of its own.
MARK = b"\x01"

TOKENIZED = struct(doc_id="long", curve="long", n_tokens="long", ids="binary")
PIECES = struct(doc_id="long", start="long", length="long", ids="binary", doc_tokens="long", sequence_id="long", offset="long")


class WordTokens(dict):
    """Ids of a white-space delimited word, as little-endian 32-bit numbers, remembered.

    The tokenizer drops white space, never joins what it separates, and doesn't
    tell capitals from small letters, so a text's ids are those of its words in
    lower case in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.size = WORDS_REMEMBERED
        self.earlier: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.normalizer = self.tokenizer.normalizer
        self.mark = self.ids(MARK.decode()).item()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't known yet, as one text with a mark between them.

        When there are too many, those not used since the last time are forgotten.
        """
        if len(self) > self.size:
            self.earlier = dict(self)
            self.clear()
        new = self._unknown(words)
        # a mark behind a letter or digit is a token of its own
        ended = [w for w in new if w[-1] in b".,?!:;" and w[-2:-1].isalnum()]
        if ended:
            new = self._unknown({*new}.difference(ended).union(w[:-1] for w in ended).union(w[-1:] for w in ended))
        for word in [w for w in new if MARK in w]:
            self[word] = self.ids(word.decode("utf-8", "replace")).tobytes()
        new = [w for w in new if MARK not in w]
        others = [w for w in new if not w.isascii()]
        for first in range(0, len(others), WORDS_AT_ONCE):
            self._encode(others[first:first + WORDS_AT_ONCE])
        new = [w for w in new if w.isascii()]
        self.tokenizer.normalizer = None  # it would leave ASCII in lower case as it is
        for first in range(0, len(new), WORDS_AT_ONCE):
            self._encode(new[first:first + WORDS_AT_ONCE])
        self.tokenizer.normalizer = self.normalizer
        self.update((w, self[w[:-1]] + self[w[-1:]]) for w in ended)

    def _unknown(self, words: set[bytes]) -> list[bytes]:
        """Words that neither this memory nor the earlier one has; the latter's are taken over."""
        new = [w for w in words if w not in self]
        self.update((w, self.earlier[w]) for w in new if w in self.earlier)
        return [w for w in new if w not in self]

    def _encode(self, new: list[bytes]) -> None:
        ids = self.ids((b" " + MARK + b" ").join([*new, b""]).decode("utf-8", "replace"))
        ends = np.flatnonzero(ids == self.mark) * 4
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, ends.tolist(), strict=True):
            self[word] = raw[start:end]
            start = end + 4


def axes(ids: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random corner (+1 or -1 on each axis) for each token id."""
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed[:, None] >> np.arange(40, 40 + DIMENSIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.int64) * 2 - 1


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of points with integer coordinates below ``2**bits``, one row each.

    Coordinates are turned level by level into the bits of the curve, from the
    highest: each level's orientation follows from the levels above it.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(n):
            turned = (x[axis] & level) > 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flips ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in range(n):
            index = index << 1 | x[axis] >> bit & 1
    return index


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert index of each document from its token ids."""
    lengths = np.array([len(x) for x in ids])
    totals = np.add.reduceat(axes(np.concatenate(ids)), np.concatenate([[0], np.cumsum(lengths)[:-1]]), axis=0)
    places = totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-9)
    return hilbert_index(((places + 1) / 2 * ((1 << BITS) - 1)).round().astype(np.int64), BITS)


def tokenized(docs: DataFrame, tokenizer: str, end_token: int, words_remembered: int = WORDS_REMEMBERED) -> DataFrame:
    """``TOKENIZED`` rows: each document's place on the curve and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = remembered(WordTokens, tokenizer), np.array([end_token], "<u4").tobytes()
        known.size = words_remembered
        for whole in batches:
            release()
            for first in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(first, DOCS_AT_ONCE)
                texts = [raw.lower().split() for raw in raw_texts(batch["text"], keep=True)]
                known.learn(set().union(*texts))
                raws = [b"".join([*map(known.__getitem__, words), end]) for words in texts]
                ids = [np.frombuffer(raw, "<u4") for raw in raws]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(curve_keys(ids)), pa.array([len(x) for x in ids], pa.int64()), pa.array(raws, pa.binary())],
                    TOKENIZED.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, TOKENIZED)


def tail_lengths(total: int) -> list[int]:
    """``total`` as powers of two, largest first."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


class Sequences:
    """Fills the sequences of one partition with pieces of documents."""

    def __init__(self, partition: int, length: int):
        self.next_id, self.length = partition << 32, length
        self.waiting: list[tuple] = []  # of the sequence that isn't full: doc_id, start, ids, doc_tokens
        self.filled = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Append a document; yields the pieces of every sequence that it fills."""
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.length - self.filled]
            self.waiting.append((doc_id, start, piece, len(ids)))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.length:
                yield from self._close(self.waiting)
                self.waiting, self.filled = [], 0

    def finish(self) -> Iterator[tuple]:
        """Deal what is left to sequences whose lengths are powers of two."""
        left, self.waiting = self.waiting, []
        for size in tail_lengths(self.filled):
            pieces = []
            while size:
                doc_id, start, ids, doc_tokens = left.pop(0)
                pieces.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    left.insert(0, (doc_id, start + size, ids[size:], doc_tokens))
                size -= len(pieces[-1][2])
            yield from self._close(pieces)


def pack(docs: DataFrame, tokenizer: str, end_token: int = 1, length: int = 2048, words_remembered: int = WORDS_REMEMBERED) -> DataFrame:
    """``PIECES`` of all documents (doc_id, text): which ids lie where in which sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers. Documents with equal
    keys are ordered by doc_id, so that even a large group of copies is spread
    over many partitions. Remembering fewer words saves memory and costs time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        forget()  # words aren't needed any more
        open_ones = Sequences(TaskContext.get().partitionId(), length)
        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in PIECES.names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)], PIECES.names)

        for whole in batches:
            for first in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(first, DOCS_AT_ONCE)
                found = [piece for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True)
                         for piece in open_ones.add(doc_id, np.frombuffer(raw, "<u4"))]
                if found:
                    yield rows(found)
        if last := list(open_ones.finish()):
            yield rows(last)

    ready = persisted(tokenized(docs, tokenizer, end_token, words_remembered), "tokens")
    n_ranges = max(1, -(-(ready.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_RANGE))
    along = ready.repartitionByRange(n_ranges, "curve", "doc_id").sortWithinPartitions("curve", "doc_id", "n_tokens", "ids")
    return along.select("doc_id", "ids").mapInArrow(run, PIECES)
