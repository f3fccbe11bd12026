"""Keyed randomness as Spark column expressions.

Every random draw is a hash of the seed and of the identity of what is being
drawn (unit, sample, cell, trial). Draws are therefore the same on every run
and on every task retry: a retried task can never redraw noise, and a lost
executor does not change any result. All functions here are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _as_columns(parts) -> list[Column]:
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def uniform(*parts) -> Column:
    """Uniform double in (0, 1) from a 64-bit hash of ``parts``."""
    h = F.xxhash64(*_as_columns(parts))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def std_normal(*parts) -> Column:
    """Standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = uniform(*parts, "normal-radius")
    u2 = uniform(*parts, "normal-angle")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def laplace(scale: Column, *parts) -> Column:
    """Laplace draw with mean 0 and the given scale, by inverse CDF."""
    u = uniform(*parts, "laplace") - F.lit(0.5)
    return -scale * F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u))


def pick_index(n: Column, *parts) -> Column:
    """Uniform integer in [0, n) for n >= 1."""
    return F.least(F.floor(uniform(*parts, "pick") * n).cast("int"), n.cast("int") - 1)


def key_text(cols: list[str]) -> Column:
    """Text form of group keys: values joined by '|', 'NULL' for null, '' if none."""
    if not cols:
        return F.lit("")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


# Membership -----------------------------------------------------------------

_WORD_BITS = 64


def _words(unit: Column, seed: int | str, drawn: int) -> list[Column]:
    """64 random bits for every 64 samples. Without the seed they can't be told from the unit, nor the seed from them."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), unit.cast("bigint").cast("string")).cast("binary"), 256)
    return [F.xxhash64(digest, F.lit(w)) for w in range(-(-drawn // _WORD_BITS))]


def member_samples(df: DataFrame, unit_col: str, seed: int | str, samples: int, complementary: bool = False,
                   out: str = "sample_id", bit: str = "bit") -> DataFrame:
    """One row per (input row, sample) with ``bit`` = 1 when the row's unit is in the sample, else 0.

    Independent draws: bit s is bit 63 - (s mod 64) of the keyed 64-bit hash
    word s div 64 of (seed, unit key), so each unit is in each sample with
    probability 1/2, independently. Complementary draws: bits are drawn for
    the first S/2 samples only, and sample s + S/2 holds exactly the units
    that sample s leaves out. The hash words are computed once per input
    row; the sample numbers are generated next to them, all in one
    code-generated stage.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    if complementary and samples % 2:
        raise ValueError("complementary sampling needs an even number of samples")
    drawn = samples // 2 if complementary else samples
    words = _words(F.col(unit_col), seed, drawn)
    n_words = len(words)
    word_cols = [f"__w{w}" for w in range(n_words)]
    with_words = df.select("*", *[word.alias(c) for word, c in zip(words, word_cols, strict=True)])
    s = F.col(out)
    upper = s >= F.lit(drawn)
    d = F.when(upper, s - F.lit(drawn)).otherwise(s) if complementary else s
    word = F.col(word_cols[0])
    for w in range(1, n_words):
        word = F.when(d >= F.lit(w * _WORD_BITS), F.col(word_cols[w])).otherwise(word)
    shift = (F.lit(_WORD_BITS - 1) - d % F.lit(_WORD_BITS)).cast("int")
    value = F.call_function("shiftrightunsigned", word, shift).bitwiseAND(F.lit(1)).cast("int")
    if complementary:
        value = F.when(upper, F.lit(1) - value).otherwise(value)
    return (with_words.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias(out))
            .withColumn(bit, value).drop(*word_cols))


def explode_members(df: DataFrame, unit_col: str, seed: int | str, samples: int,
                    complementary: bool = False, out: str = "sample_id") -> DataFrame:
    """One row per sample that holds the row's unit, with the sample id in ``out``."""
    return (member_samples(df, unit_col, seed, samples, complementary, out, "__bit")
            .where(F.col("__bit") == 1).drop("__bit"))


def member_words(unit: Column, seed: int | str, samples: int, complementary: bool = False) -> Column:
    """Mask of a unit's samples in 64-bit words: the bits that :func:`member_samples` reads.

    Bits beyond the last sample are 0. With complementary draws, the words of the upper half of the samples follow those of the lower.
    """
    drawn = samples // 2 if complementary else samples
    words, last = _words(unit, seed, drawn), drawn % _WORD_BITS
    halves = [words, [F.bitwise_not(w) for w in words]] if complementary else [words]
    rest = F.lit(-1 << (_WORD_BITS - last)) if last else F.lit(-1)
    return F.array(*[w.bitwiseAND(rest) if i == len(words) - 1 else w for half in halves for i, w in enumerate(half)])


def masked_samples(masks: DataFrame, words: str, samples: int, complementary: bool = False) -> DataFrame:
    """One row for each sample in the mask of a row, with ``sample_id`` in place of the mask."""
    drawn = samples // 2 if complementary else samples
    place = f"(sample_id % {drawn} + sample_id DIV {drawn} * {-(-drawn // _WORD_BITS) * _WORD_BITS})"
    return masks.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample_id")).where(holds(words, place)).drop(words)


def masked_sums(rows: DataFrame, words: str, samples: int, keys: list[str], sums: list[str], complementary: bool = False) -> DataFrame:
    """Sums of the columns ``sums`` per sample and ``keys``, over rows with a mask of :func:`member_words`.

    Rows are summed by each byte of their masks first, and only these sums, 255 at most for each
    byte and group, are repeated for the samples in them. So with 128 samples a row is added 16 times, not 64.
    """
    drawn = samples // 2 if complementary else samples
    n_words = -(-drawn // _WORD_BITS) * (2 if complementary else 1)
    half = -(-drawn // _WORD_BITS) * _WORD_BITS
    totals = [F.sum(c).alias(c) for c in sums]
    by_byte = (rows.select(*keys, *sums, words, F.explode(F.sequence(F.lit(0), F.lit(n_words * 8 - 1))).alias("__byte"))
               .withColumn("__bits", F.expr(f"CAST(shiftrightunsigned({words}[__byte DIV 8], 56 - __byte % 8 * 8) & 255 AS INT)"))
               .where("__bits <> 0").groupBy(*keys, "__byte", "__bits").agg(*totals))
    place = "(__byte * 8 + __bit)"
    return (by_byte.select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("__bit"))
            .where("shiftright(__bits, 7 - __bit) % 2 = 1")
            .withColumn("sample_id", F.expr(f"CAST({place} % {half} + {place} DIV {half} * {drawn} AS INT)"))
            .groupBy("sample_id", *keys).agg(*totals))


def holds(words: str, sample: str) -> str:
    """SQL condition that a mask of :func:`member_words` holds a sample."""
    return (f"shiftrightunsigned({words}[CAST({sample} AS INT) DIV {_WORD_BITS}], CAST({_WORD_BITS - 1} - {sample} % {_WORD_BITS} AS INT)) % 2 <> 0")
