"""Helpers to write lifted queries: pre-aggregate per unit, then fan out.

Fanning every input row out to its ~S/2 samples multiplies the work by S/2.
For decomposable aggregates (sum, count, and the sums and counts behind an
average or a ratio) the rows are first summed per (unit, group); only these
partial rows are fanned out, and the per-sample sums are taken with a
map-side partial aggregation. Where groups are few, partial rows are summed
once more before the fan-out, by the bytes of their sample masks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sampling import Sampler


def lifted_sums(sampler: Sampler, rows: DataFrame, unit_col: str, keys: Sequence[str],
                partials: Mapping[str, Column], counts: Sequence[str] = (), units_checked: bool = False,
                many_groups: bool = False) -> DataFrame:
    """Per-sample sums of ``partials`` grouped by ``keys``.

    ``partials`` maps a name to a per-row value (summed; null values skipped).
    Names in ``counts`` are counts: 0 rather than null where a sample has no
    rows. With no keys the result has exactly one row per sample (a sample
    with no rows gets null sums and zero counts). ``units_checked`` and
    ``many_groups`` (hundreds, or as many as the tables bring) are passed to :meth:`Sampler.sums`.
    """
    keys = list(keys)
    pre = rows.groupBy(unit_col, *keys).agg(*[F.sum(v).alias(n) for n, v in partials.items()])
    per_sample = sampler.sums(pre, unit_col, keys, list(partials), units_checked, many_groups)
    if not keys:
        per_sample = sampler.spine().join(per_sample, "sample_id", "left")
    for name in counts:
        per_sample = per_sample.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    return per_sample


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(num: str, den: str) -> Column:
    """num / den as double; null when den is 0 or null."""
    return as_double(num) / F.nullif(as_double(den), F.lit(0.0))
