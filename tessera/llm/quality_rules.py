"""Rules that reject low-quality texts, with cutoffs of proven risk.

Each rule compares one ratio of a text with a cutoff. The cutoffs aren't set by
hand: labelled documents show how many good texts each candidate cutoff would
reject, and only cutoffs are used whose rate of false rejection is below a
limit by an exact binomial test. The limit holds in every length band, and for
all rules and bands together with the stated confidence:

* the limit and the error probability are shared out over rules and bands
  (Bonferroni), so that all promises hold at once;
* within one rule and band, cutoffs are tested from the loosest to the
  strictest, and testing ends at the first that fails (fixed sequence), which
  needs no further correction.

With few labels nothing can be proven and no rule rejects anything.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import raw_texts, struct

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that don't begin a character of a word: white space and UTF-8 continuation bytes.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

MEASURES = struct(n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long",
                  n_lines="long", n_upper="long")

#: Candidate cutoffs of each rule, from the loosest; a text fails above the cutoff.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15),
    "repeated_line_share": (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
    "upper_case_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "chars_per_word": (60.0, 40.0, 30.0, 20.0, 15.0, 12.0),
}
#: Lowest number of words of each length band.
BANDS = (0, 200, 800)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    size = len(numbers)
    pairs = codes[:-2] * size + codes[1:-1]
    if size >= 1 << 21:  # three numbers of a very rich text don't fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * size + codes[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, np.unique(twice))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:len(found) + shift] |= found
    return int(covered.sum())


def measure(raw: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(raw.translate(None, NOT_COUNTED)), len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines), len(raw) - len(raw.translate(None, UPPER)),
    )


def text_measures(text: Column) -> Column:
    """Struct of ``MEASURES`` of a text column; a null text has no words."""
    def measured(texts: pa.Array) -> pa.Array:
        columns = zip(*map(measure, raw_texts(texts)), strict=True) if len(texts) else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES.names)

    return F.arrow_udf(measured, MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Texts under 50 words, or with over half of their words in repeated windows."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def ratios(m: Column) -> dict[str, Column]:
    """The ratio that each rule judges; 0 for a text without words."""
    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    return {
        "symbols_per_word": share(m.n_symbols, m.n_words),
        "repeated_word_share": share(m.n_repeat_words, m.n_words),
        "repeated_line_share": share(m.n_dup_lines, m.n_lines),
        "upper_case_share": share(m.n_upper, m.word_chars),
        "chars_per_word": share(m.word_chars, m.n_words),
    }


def band(m: Column) -> Column:
    """Number of the length band."""
    return sum((m.n_words >= least).cast("int") for least in BANDS[1:])


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of probability ``p``.

    The terms are summed from ``k`` away from the mean, where they shrink fast.
    """
    if k >= n:
        return 1.0
    below = k < n * p
    i = k if below else k + 1
    term = math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17:
        total += term
        if below:
            term *= i * (1 - p) / ((n - i + 1) * p)
            i -= 1
        else:
            term *= (n - i) * p / ((i + 1) * (1 - p))
            i += 1
    return total if below else 1 - total


@dataclass(frozen=True)
class Risk:
    """At most ``limit`` of a band's good texts are rejected, with probability ``1 - error`` for all bands at once."""

    limit: float = 0.05
    error: float = 0.05
    #: A cutoff is only worth using if each good text it rejects comes with this many bad ones.
    worth: float = 20.0


def choose_cutoff(cutoffs: tuple[float, ...], good: list[int], bad: list[int], n_good: int, risk: Risk) -> float | None:
    """The most useful cutoff that is proven safe, or None.

    ``good`` and ``bad`` are the labelled texts above each cutoff, of ``n_good``
    good ones in all; ``risk`` is the share of this rule and band.
    """
    best, best_gain = None, 0.0
    for cutoff, wrong, right in zip(cutoffs, good, bad, strict=True):
        if not n_good or binomial_at_most(wrong, n_good, risk.limit) > risk.error:
            break
        if (gain := right - risk.worth * wrong) > best_gain:
            best, best_gain = cutoff, gain
    return best


def calibrate(measured: DataFrame, labels: DataFrame, risk: Risk | None = None) -> dict[tuple[int, str], float]:
    """Cutoff by (length band, rule) from all labelled documents.

    ``measured`` has ``doc_id`` and ``measures``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad). Rows without id or label don't count, nor do
    texts that fail the base rules anyway. A document with both labels counts
    for each. Only one row per band comes to the driver.
    """
    risk = risk or Risk()
    m = F.col("measures")
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    judged = measured.where(~base_failed(m)).select("doc_id", band(m).alias("band"), *(v.alias(k) for k, v in ratios(m).items()))
    above = [F.sum(((F.col(rule) > cutoff) & (F.col("quality") == label)).cast("long")).alias(f"{rule}_{label}_{i}")
             for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs) for label in (0, 1)]
    share = Risk(risk.limit / len(CUTOFFS), risk.error / (len(CUTOFFS) * len(BANDS)), risk.worth)
    chosen = {}
    for row in judged.join(known, "doc_id").groupBy("band").agg(F.sum("quality").alias("n_good"), *above).collect():
        for rule, cutoffs in CUTOFFS.items():
            bad, good = ([row[f"{rule}_{label}_{i}"] for i in range(len(cutoffs))] for label in (0, 1))
            if (cutoff := choose_cutoff(cutoffs, good, bad, row["n_good"], share)) is not None:
                chosen[row["band"], rule] = cutoff
    return chosen


def passes(m: Column, chosen: dict[tuple[int, str], float]) -> Column:
    """True for texts that pass the base rules and every cutoff of their band."""
    failed, ratio = base_failed(m), ratios(m)
    for (number, rule), cutoff in sorted(chosen.items()):
        failed = failed | ((band(m) == number) & (ratio[rule] > cutoff))
    return ~failed
