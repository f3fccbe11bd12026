"""Release mechanisms: noisy numeric cells, drawn text cells, reassembly.

Numeric cell: the value of a uniformly drawn sample plus Gaussian noise with
variance ``var_pop / (2 * mi)``. Text cell: a uniform draw from the distinct
non-null values the cell took (the bound ``mi`` does not enter). Refused
cells release null. All draws are keyed by (seed, query, cell, group, mi,
trial), so a release is reproducible and never redrawn by a task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.rng import key_text, pick_index, std_normal

MI_SWEEP: tuple[float, ...] = (1 / 128, 1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0, 2.0, 4.0)
DEFAULT_MI = 0.5
DEFAULT_TRIALS = 1000


RELEASE_COLUMNS = ("cell", "kind", "refused", "scale")


def _with_draw_key(stats: DataFrame, keys: list[str], query: str, seed: int | str) -> DataFrame:
    """Add the key of a cell's draws, which tells nothing about the seed or about other cells' keys."""
    named = F.concat_ws("|", F.lit(str(seed)), F.lit(query), F.col("cell"), key_text(keys))
    return stats.withColumn("draw_key", F.sha2(named.cast("binary"), 256))


def _release_exprs(mi: Column, trial: Column) -> tuple[Column, Column]:
    """Numeric and text release of the current cell for one trial.

    Numeric: value of a uniformly drawn sample plus N(0, scale) noise; text:
    uniform draw from the distinct values; null for refused cells.
    """
    parts = [F.col("draw_key"), mi, trial]
    picked = F.element_at(F.col("vals"), pick_index(F.size("vals"), *parts) + 1)
    noisy = picked + F.sqrt(F.col("scale")) * std_normal(*parts)
    text = F.element_at(F.col("texts"), pick_index(F.size("texts"), *parts) + 1)
    numeric = F.col("kind") == "numeric"
    return (F.when(numeric & ~F.col("refused"), noisy),
            F.when(~numeric & ~F.col("refused"), text))


def _with_scale(stats: DataFrame, mi: Column) -> DataFrame:
    scale = F.col("var_pop") / (F.lit(2.0) * mi)
    return stats.withColumn("scale", F.when(F.col("kind") == "numeric", scale))


def _mi_col(mi: float | Column) -> Column:
    return mi if isinstance(mi, Column) else F.lit(float(mi))


def release_cells(stats: DataFrame, keys: list[str], query: str, seed: int | str,
                  mi: float | Column, trial: int = 0) -> DataFrame:
    """One release per cell: adds ``scale``, ``release_num`` and ``release_txt``.

    Keeps every column of ``stats`` except the sample values, so a ``mi``
    column, if present, stays.
    """
    mi_col = _mi_col(mi)
    num, txt = _release_exprs(mi_col, F.lit(int(trial)))
    out = _with_scale(_with_draw_key(stats, keys, query, seed), mi_col).withColumn("release_num", num).withColumn("release_txt", txt)
    return out.drop("vals", "sample_ids", "txts", "texts", "draw_key")


def release_trials(stats: DataFrame, keys: list[str], query: str, seed: int | str,
                   mi: float | Column, trials: int = DEFAULT_TRIALS, drawn_sample: bool = False) -> DataFrame:
    """``trials`` independent releases per cell, one row per (cell, trial); a refused cell has one row, of trial 0.

    ``drawn_sample`` adds the sample whose value was drawn, which must not be published.
    The trial numbers are generated inside the cell's row and the draws are
    plain column expressions over them, so the whole release stays in one
    code-generated stage; the projection right after the generator drops the
    cell's sample values, which are never written per trial.
    """
    mi_col = _mi_col(mi)
    # Each cell expands to many releases: spread the cells by a hash of their
    # identity (retries see the same split) and let adaptive execution size
    # the partitions, so a few cells stay in a few tasks and files while
    # millions of cells are spread over the cluster.
    spread = [*keys, "cell"] + (["mi"] if "mi" in stats.columns else [])
    scaled = _with_scale(_with_draw_key(stats.repartition(*spread), keys, query, seed), mi_col)
    kept = [c for c in scaled.columns if c not in ("vals", "sample_ids", "txts", "texts", "var_pop", "n_present", "n_values", "draw_key")]
    num, txt = _release_exprs(mi_col, F.col("trial"))
    place = pick_index(F.size("vals"), F.col("draw_key"), mi_col, F.col("trial")) + 1
    drawn = [F.when(~F.col("refused"), F.element_at("sample_ids", place)).alias("drawn_sample")] if drawn_sample else []
    last = F.when(F.col("refused"), 0).otherwise(trials - 1)
    return (scaled.select("*", F.explode(F.sequence(F.lit(0), last)).alias("trial"))
            .select(*kept, "trial", num.alias("release_num"), txt.alias("release_txt"), *drawn))


def every_trial(releases: DataFrame, trials: int = DEFAULT_TRIALS) -> DataFrame:
    """Releases with a row for each trial of refused cells too."""
    numbers = F.when(F.col("refused"), F.sequence(F.lit(0), F.lit(trials - 1))).otherwise(F.array("trial"))
    return releases.withColumn("trial", F.explode(numbers))


def with_mi(stats: DataFrame, mis: Sequence[float] = MI_SWEEP) -> DataFrame:
    """Repeat every cell once per information bound (column ``mi``)."""
    return stats.withColumn("mi", F.explode(F.array(*[F.lit(float(m)) for m in mis])))


def reassemble(releases: DataFrame, keys: list[str], outputs: list[str],
               text_outputs: Sequence[str] = (), extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pivot released cells back to the query's shape: one row per group.

    ``extra_keys`` (for example ``mi``) are kept as leading group columns.
    """
    text_outputs = set(text_outputs)
    group = [*extra_keys, *keys]
    aggs = []
    for c in outputs:
        value = "release_txt" if c in text_outputs else "release_num"
        aggs.append(F.first(F.when(F.col("cell") == c, F.col(value)), ignorenulls=True).alias(c))
    return releases.groupBy(*group).agg(*aggs)


def reassemble_arrays(releases: DataFrame, keys: list[str], outputs: list[str],
                      text_outputs: Sequence[str] = ()) -> DataFrame:
    """Evaluation form: every cell holds the array of its releases in trial order.

    A refused cell holds an array of one null; ``frac_nulls`` is 1.0 for a
    group whose first output is refused, else 0.0.
    """
    text_outputs = set(text_outputs)
    aggs = []
    for c in outputs:
        field = "t" if c in text_outputs else "n"
        this = F.col("cell") == c
        # collect_list skips the nulls of other cells' rows; sorting the
        # (trial, value) pairs puts the releases in trial order
        pairs = F.sort_array(F.collect_list(F.when(this, F.struct(
            "trial", F.col("release_num").alias("n"), F.col("release_txt").alias("t")))))
        refused = F.max(F.when(this, F.col("refused").cast("int")))
        null_one = F.array(F.lit(None).cast("string" if field == "t" else "double"))
        aggs.append(F.when(refused == 1, null_one).when(refused == 0, pairs.getField(field)).alias(c))
    first_refused = F.max(F.when(F.col("cell") == outputs[0], F.col("refused").cast("int")))
    aggs.append(first_refused.cast("double").alias("frac_nulls"))
    return releases.groupBy(*keys).agg(*aggs)
