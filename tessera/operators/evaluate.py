"""Utility of private releases measured against exact answers.

Inputs are long frames: exact values ``(query, group, column, t)`` and
releases ``(query, mi, group, column, trial, release)``, where ``group`` is
the text form of the group keys (see :func:`tessera.functions.rng.key_text`).
Joins are on these columns, so many queries with different keys are
evaluated in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rng import key_text


def exact_long(exact: DataFrame, query: str, keys: Sequence[str], columns: Mapping[str, float],
               labels: Sequence[str] = ()) -> DataFrame:
    """Exact result to ``(query, group, label, column, t, factor)`` rows, one per cell.

    ``group`` holds the keys shared with the private result; ``label`` names
    the row in the evaluation, by ``labels`` if its own keys are others.
    """
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("t"),
                        F.lit(float(f)).alias("factor")) for c, f in columns.items()]
    return exact.select(F.lit(query).alias("query"), key_text(list(keys)).alias("group"),
                        key_text(list(labels or keys)).alias("label"),
                        F.explode(F.array(*entries)).alias("e")).select("query", "group", "label", "e.*")


def releases_long(releases: DataFrame, query: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Released numeric cells to ``(query, mi, group, column, trial, release)`` rows."""
    return (releases.where(F.col("cell").isin(*columns))
            .select(F.lit(query).alias("query"), "mi", key_text(list(keys)).alias("group"),
                    F.col("cell").alias("column"), "trial", F.col("release_num").alias("release")))


def cell_errors(exact: DataFrame, releases: DataFrame, mis: Sequence[float], trials: int) -> DataFrame:
    """Per (query, mi, group, column): mean relative error in percent and refusal.

    rel_error = mean over non-null releases r of 100 * |c*r - t| / t, null
    when no release is non-null, the group is missing or t is 0. A cell is
    refused when fewer than ``trials`` releases are non-null (a group missing
    from the private result counts as refused).
    """
    per_mi = exact.withColumn("mi", F.explode(F.array(*[F.lit(float(m)) for m in mis])))
    joined = per_mi.join(releases, ["query", "mi", "group", "column"], "left")
    err = F.lit(100.0) * F.abs(F.col("factor") * F.col("release") - F.col("t")) / F.nullif(F.col("t"), F.lit(0.0))
    return joined.groupBy("query", "mi", F.col("label").alias("group"), "column").agg(
        F.avg(err).alias("rel_error"),
        (F.count("release") < F.lit(trials)).alias("refused"))


def refusal_rates(errors: DataFrame, by: Sequence[str] = ("query",)) -> DataFrame:
    """Cells, refused cells and refused percentage per ``by`` columns."""
    return errors.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.col("refused").cast("bigint")).alias("refused")).withColumn(
        "refused_pct", F.lit(100.0) * F.col("refused") / F.col("cells"))


def error_by_mi(errors: DataFrame) -> DataFrame:
    """Mean of non-null cell errors and refused percentage per (query, mi)."""
    return errors.groupBy("query", "mi").agg(
        F.avg("rel_error").alias("mean_error"),
        (F.lit(100.0) * F.avg(F.col("refused").cast("double"))).alias("refused_pct"))


def rank_agreement(exact_ranked: DataFrame, releases: DataFrame, cells: Sequence[str], trials: int,
                   mis: Sequence[float]) -> DataFrame:
    """Per (mi, rank, cell) of the exact rows: percent of releases equal to the exact text.

    ``exact_ranked`` has a 0-based ``rank`` and the text columns;
    ``releases`` has (mi, rank, cell, trial, release). Null when every
    release is null or the rank is missing from the private result.
    """
    exact = exact_ranked.select("rank", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cell"), F.col(c).cast("string").alias("truth")) for c in cells])).alias("e")
    ).select("rank", "e.cell", "e.truth")
    grid = exact.withColumn("mi", F.explode(F.array(*[F.lit(float(m)) for m in mis])))
    joined = grid.join(releases, ["mi", "rank", "cell"], "left")
    agree = F.sum(F.when(F.col("release") == F.col("truth"), 1).otherwise(0))
    return joined.groupBy("mi", "rank", "cell").agg(
        F.when(F.count("release") == 0, F.lit(None)).otherwise(F.lit(100.0) * agree / F.lit(float(trials)))
        .alias("agreement"))


def set_overlap(exact_values: DataFrame, releases: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Per (mi, cell): 100 * mean over trials of |R_t & A| / |R_t | A|.

    ``exact_values`` is (cell, value) for the exact set A; ``releases`` is
    (mi, cell, trial, release). Sizes come from joins and counts, never from
    collecting a set into one row. A trial whose R_t and A are both empty has
    no ratio; the result is null when no trial has one. ``grid`` (mi, cell,
    trial) names the trials that were made, as one that released nothing has no rows.
    """
    a = exact_values.where(F.col("value").isNotNull()).distinct()
    a_size = a.groupBy("cell").agg(F.count(F.lit(1)).alias("n_a"))
    r = releases.where(F.col("release").isNotNull()).select("mi", "cell", "trial", F.col("release").alias("value")).distinct()
    trials = (releases if grid is None else grid).select("mi", "cell", "trial").distinct()
    r_size = r.groupBy("mi", "cell", "trial").agg(F.count(F.lit(1)).alias("n_r"))
    both = r.join(a, ["cell", "value"]).groupBy("mi", "cell", "trial").agg(F.count(F.lit(1)).alias("n_both"))
    per_trial = (trials.join(r_size, ["mi", "cell", "trial"], "left").join(both, ["mi", "cell", "trial"], "left")
                 .join(a_size, "cell", "left")
                 .select("mi", "cell", "trial",
                         F.coalesce("n_r", F.lit(0)).alias("n_r"), F.coalesce("n_both", F.lit(0)).alias("n_both"),
                         F.coalesce("n_a", F.lit(0)).alias("n_a")))
    union = F.col("n_r") + F.col("n_a") - F.col("n_both")
    ratio = F.when(union > 0, F.col("n_both") / union)
    return per_trial.groupBy("mi", "cell").agg((F.lit(100.0) * F.avg(ratio)).alias("iou"))
