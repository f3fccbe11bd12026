"""Quality classifier: logistic regression over hashed word n-grams.

Features are hashed: single words and word pairs, and runs of one to three word
shapes (how a word begins and ends, and whether it repeats the word before),
which carry over to words that training never met. The weights are trained with
follow-the-regularised-leader updates on a bounded sample of labelled
documents, in shards whose weights are averaged. A text's score is the logistic
function of a sparse dot product: the mean weight of its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import raw_texts, struct

BITS = 18
#: Total of a text's feature values; all texts get the same, whatever their length.
SCALE = 20.0
BYTES_AT_ONCE = 1 << 21
WEIGHTS = struct(shard="int", docs="long", bias="double", weights="binary")

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Kinds of bytes: capital, small letter or part of a longer character, digit; any other stands for itself.
KIND = np.arange(256, dtype=np.uint64)
KIND[65:91], KIND[97:123], KIND[128:], KIND[48:58] = 1, 2, 2, 3
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def features(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word of the texts (one row a word), and the first row of each text and the end."""
    joined = b"\n".join(raws) + b"\n"
    buffer = np.frombuffer(joined + bytes(8), np.uint8)
    inside = ~IS_SPACE[buffer[:len(joined)]]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    first, end = edges[::2], edges[1::2]
    rows = np.searchsorted(first, np.cumsum([0, *(len(raw) + 1 for raw in raws)]))
    length = end - first
    eight = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))  # the eight bytes from each place
    word = (eight[first] & FIRST_BYTES[np.minimum(length, 8)]) * ODD[0]
    word += np.where(length > 8, eight[np.maximum(end - 8, 0)], 0) * ODD[1] + length.astype(np.uint64) * ODD[2]
    word ^= word >> np.uint64(32)
    starts = np.zeros(len(word) + 3, dtype=bool)  # no n-gram reaches over the end of a text
    starts[rows] = True

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        alone = np.logical_or.reduce([starts[i:len(values) + i] for i in range(1, by + 1)])
        return np.where(alone, 0, np.append(values, np.zeros(by, np.uint64))[by:])

    repeats = (np.append(False, word[1:] == word[:-1])[:len(word)] & ~starts[:len(word)]).astype(np.uint64)
    shape = KIND[buffer[first]] | KIND[buffer[np.minimum(first + 1, end - 1)]] << np.uint64(8) | KIND[buffer[end - 1]] << np.uint64(16)
    shape = (shape | repeats << np.uint64(24) | np.uint64(1 << 25)) * ODD[3]
    two = shape ^ shifted(shape, 1) * ODD[0]
    hashes = np.stack([word, word + shifted(word, 1) * ODD[1], shape, two, two ^ shifted(shape, 2) * ODD[2]], axis=1)
    return (hashes * ODD[0] >> np.uint64(64 - BITS)).astype(np.int64), rows


@dataclass
class Ftrl:
    """Follow the regularised leader, with a learning rate for each coordinate."""

    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last one is the bias

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        grown = self.n[at] + slope ** 2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = grown


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, raws: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text; a text without words has only the bias."""
        found, rows = features(raws)
        sums = np.append(0.0, np.cumsum(self.weights[found].sum(axis=1, dtype=np.float64)))[rows]
        means = np.diff(sums) / np.maximum(np.diff(rows) * found.shape[1], 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + SCALE * means, -500, 500)))


def train(labelled: DataFrame, epochs: int = 3, shards: int = 8) -> QualityModel:
    """Train on all rows of ``labelled`` (text, quality 0 or 1), which the caller has bounded.

    Every shard is one task; only their weights, of fixed size, come to the driver.
    """
    def fit(shard: pa.Table) -> pa.Table:
        model, docs = Ftrl(), []
        shard = shard.sort_by([("draw", "ascending")])
        for raw, label in zip(raw_texts(shard["text"].combine_chunks()), shard["quality"].to_pylist(), strict=True):
            at, counts = np.unique(features([raw])[0], return_counts=True)
            docs.append((np.append(at, 1 << BITS), np.append(counts * (SCALE / max(1, counts.sum())), 1.0), label))
        for _ in range(epochs):
            for doc in docs:
                model.learn(*doc)
        weights = model.weights(slice(None))
        return pa.table([pa.array([shard["shard"][0].as_py()], pa.int32()), pa.array([len(docs)], pa.int64()), pa.array([weights[-1]]),
                         pa.array([weights[:-1].astype(np.float32).tobytes()])], WEIGHTS.names)

    draw = F.xxhash64("text", "quality")
    dealt = labelled.select("text", F.col("quality").cast("int"), draw.alias("draw"), F.pmod(draw, F.lit(shards)).cast("int").alias("shard"))
    found = sorted(dealt.groupBy("shard").applyInArrow(fit, WEIGHTS).collect())
    total = sum(row.docs for row in found) or 1
    weights = sum((np.frombuffer(row.weights, np.float32) * (row.docs / total) for row in found), np.zeros(1 << BITS, np.float32))
    return QualityModel(weights.astype(np.float32), sum(row.bias * row.docs / total for row in found))


def bounded_labels(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of (doc_id, quality) at most, drawn by hash of the id; all rows if there are fewer."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    count = known.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return known.where(drawn * count < most)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text, from 0 to 1; a null text counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        found, part, size = [np.empty(0)], [], 0
        for raw in raw_texts(texts):
            part.append(raw)
            size += len(raw)
            if size >= BYTES_AT_ONCE:
                found.append(model.scores(part))
                part, size = [], 0
        if part:
            found.append(model.scores(part))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, T.DoubleType())(text)
