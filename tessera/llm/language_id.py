"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of varying length predicts the next
byte. A byte never seen in a context costs an escape and is then predicted from
the next shorter context; below the empty context every byte is equally likely.
A text belongs to the language whose frozen statistics encode it in the fewest
bits.

The contexts are the same for all languages: every context of one byte, and the
most frequent ones of two and three. Since the statistics are frozen, the whole
chain of escapes is worked out once for every (context, next byte), and scoring
a text is a walk of table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import evaluated_once, raw_texts, struct

UNKNOWN = "und"
#: What stands before a text, as the context of its first bytes.
BEFORE = b"   "
#: Code lengths in the table over all languages; it bounds the number of contexts.
TABLE_SIZE = 6_000_000
#: Longer contexts however many languages there are; beyond about twenty the table grows by 2 MB with each.
LEAST_CONTEXTS = 2000
BYTES_AT_ONCE = 1 << 19

GRAMS = struct(lang="string", gram="long", n="long")
PREDICTION = struct(lang_pred="string", score="double")


def grams(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the texts with the three bytes before it as one number, and where each text begins and ends."""
    buffer = np.frombuffer(BEFORE + BEFORE.join(raws), np.uint8).astype(np.uint32)
    ends = np.cumsum([len(raw) + len(BEFORE) for raw in raws]) - len(BEFORE)
    return buffer[:-3] << 24 | buffer[1:-2] << 16 | buffer[2:-1] << 8 | buffer[3:], ends - [len(raw) for raw in raws], ends


def count_grams(labelled: DataFrame) -> DataFrame:
    """``GRAMS``: how often each four-byte sequence occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, raw in zip(batch["lang"].to_pylist(), raw_texts(batch["text"]), strict=True):
                by_lang.setdefault(lang, []).append(raw)
            for lang, raws in by_lang.items():
                found, starts, ends = grams(raws)
                inside = np.zeros(len(found) + 1, dtype=np.int8)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                values, counts = np.unique(found[np.cumsum(inside[:-1]) > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts)], GRAMS.names)

    return labelled.select("lang", "text").mapInArrow(run, GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def sample_by_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """About ``docs_per_language`` whole documents of each language, chosen by hash of their text.

    The counts are broadcast: they have one short row for each language.
    """
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n_of_lang"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(F.broadcast(counts), "lang").where(drawn * F.col("n_of_lang") < docs_per_language).select("lang", "text")


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths of every next byte in every context, for each language."""

    langs: list[str]
    #: Row of ``states`` by the two bytes before.
    pairs: np.ndarray
    #: Context by that row and the byte before the two.
    states: np.ndarray
    #: Bits by (context, next byte) and language.
    bits: np.ndarray

    def lengths(self, raws: list[bytes]) -> np.ndarray:
        """Bits of each text (rows) in each language (columns)."""
        found, starts, ends = grams(raws)
        state = self.states[self.pairs[found >> 8 & 0xFFFF] << 8 | (found >> 24)]
        costs = self.bits[state << 8 | (found & 0xFF)]
        bounds = np.append(np.stack([starts, ends], axis=1).ravel(), len(costs))
        costs = np.concatenate([costs, np.zeros((1, len(self.langs)), np.float32)])
        sums = np.add.reduceat(costs, bounds, axis=0, dtype=np.float64)[:-1:2]
        return np.where((ends > starts)[:, None], sums, 0)


def build_trees(counts: pa.Table) -> ContextTrees:
    """Context trees from the rows of ``count_grams``."""
    langs = sorted(set(counts["lang"].to_pylist()))
    n_langs = max(1, len(langs))
    lang = np.array([langs.index(x) for x in counts["lang"].to_pylist()], dtype=np.int64)
    gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy().astype(np.float64)

    def frequent(contexts: np.ndarray, most: int) -> np.ndarray:
        values, at = np.unique(contexts, return_inverse=True)
        total = np.bincount(at, n, len(values))
        return np.sort(values[np.lexsort((values, -total))[:most]])

    room = max(LEAST_CONTEXTS, TABLE_SIZE // 256 // n_langs - 257)
    triples = frequent(gram >> 8, max(0, room * 2 // 3))
    pairs = np.union1d(frequent(gram >> 8 & 0xFFFF, max(0, room // 3)), triples & 0xFFFF).astype(np.int64)

    def code_lengths(context: np.ndarray, size: int, parent: np.ndarray) -> np.ndarray:
        """Bits by (context, next byte, language); ``parent`` has those of the next shorter context."""
        used = context >= 0
        cell = (context[used] * 256 + (gram[used] & 0xFF)) * n_langs + lang[used]
        seen = np.bincount(cell, n[used], size * 256 * n_langs).reshape(size, 256, n_langs)
        kinds, total = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            return np.where(seen > 0, np.log2((total + kinds) / seen), escape + parent)

    def places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
        at = np.searchsorted(among, values)
        return np.where(np.append(among, -1)[at] == values, at, -1)

    none = code_lengths(np.zeros(len(gram), np.int64), 1, np.full((1, 256, n_langs), 8.0))
    one = code_lengths(gram >> 8 & 0xFF, 256, none)
    two = code_lengths(places(gram >> 8 & 0xFFFF, pairs), len(pairs), one[pairs & 0xFF])
    three = code_lengths(places(gram >> 8, triples), len(triples), two[places(triples & 0xFFFF, pairs)])

    rows = np.arange(65536) & 0xFF
    rows[pairs] = 256 + np.arange(len(pairs))
    states = np.repeat(np.arange(256 + len(pairs)), 256)
    states[rows[triples & 0xFFFF] << 8 | triples >> 16] = 256 + len(pairs) + np.arange(len(triples))
    bits = np.concatenate([one, two, three]).astype(np.float32).reshape(-1, n_langs)
    return ContextTrees(langs, rows.astype(np.int32), states.astype(np.int32), bits)


def train(labelled: DataFrame, docs_per_language: int = 1000) -> ContextTrees:
    """Context trees from a bounded sample of (lang, text); rows without either are left out."""
    known = labelled.where("lang is not null and text is not null")
    return build_trees(count_grams(sample_by_language(known, docs_per_language)).toArrow())


def has_letter(raw: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", raw)) or any(map(str.isalpha, raw.decode("utf-8", "replace")))


def predicted_language(text: Column, trees: ContextTrees) -> Column:
    """``PREDICTION`` of each text: the language and its share among all by likelihood.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if no language has been learnt.
    """
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, part, size = [], [], [], 0

        def flush() -> None:
            lengths = trees.lengths(part)
            best = lengths.argmin(axis=1)
            shares = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
            for raw, i, share in zip(part, best, shares, strict=True):
                known = has_letter(raw)
                langs.append(trees.langs[i] if known else UNKNOWN)
                scores.append(float(share) if known else 0.0)

        for raw in raw_texts(texts):
            if not trees.langs:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            part.append(raw)
            size += len(raw)
            if size >= BYTES_AT_ONCE:
                flush()
                part, size = [], 0
        if part:
            flush()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], PREDICTION.names)

    return evaluated_once(predict, PREDICTION)(text)
