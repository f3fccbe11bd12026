"""Cells of a lifted result: the values one output cell takes across samples.

A lifted result has one row per (sample_id, group) with the query's output
columns. A *cell* is one (group, output column); its sample values are the
column's values over the S samples. A cell is *refused* when it has fewer
than S non-null values, i.e. the group is missing or null in some sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.rng import holds, member_words

def to_cells(lifted: DataFrame, keys: list[str], outputs: list[str],
             text_outputs: list[str] = ()) -> DataFrame:
    """Unpivot a lifted result to ``(keys..., sample_id, cell, num, txt)`` rows.

    Numeric outputs land in ``num`` (as double), text outputs in ``txt``.
    """
    text_outputs = set(text_outputs)
    entries = []
    for c in outputs:
        is_text = c in text_outputs
        entries.append(F.struct(
            F.lit(c).alias("cell"),
            (F.lit(None).cast("double") if is_text else F.col(c).cast("double")).alias("num"),
            (F.col(c).cast("string") if is_text else F.lit(None).cast("string")).alias("txt"),
        ))
    return (lifted.select(*keys, F.col("sample_id").cast("int").alias("sample_id"),
                          F.explode(F.array(*entries)).alias("__c"))
            .select(*keys, "sample_id", "__c.cell", "__c.num", "__c.txt"))


def cell_stats(cells: DataFrame, keys: list[str], samples: int,
               text_outputs: list[str] = ()) -> DataFrame:
    """Per cell: presence, non-null count, refusal, population variance and values.

    Columns: keys..., cell, kind ('numeric' or 'text'), n_present (samples in
    which the group occurs), n_values (non-null values), refused,
    var_pop (null when refused or text), vals (numeric values in sample
    order, complete when not refused), sample_ids (the samples those values
    come from), txts (text values in the same order), texts (sorted distinct
    non-null text values). More than one row for a cell in one sample means the group key
    repeats within a sample; that is an error and stops the job.
    """
    text_outputs = list(text_outputs)
    grouped = cells.groupBy(*keys, "cell").agg(
        F.sort_array(F.collect_list(F.struct("sample_id", "num", "txt"))).alias("__pairs"),
        F.count("num").alias("__n_num"),
        F.count("txt").alias("__n_txt"),
        F.var_pop("num").alias("__var"),
        F.array_sort(F.collect_set("txt")).alias("texts"),
    )
    n_rows = F.size("__pairs")
    n_present = F.size(F.array_distinct(F.col("__pairs").getField("sample_id")))
    kind = F.when(F.col("cell").isin(text_outputs), F.lit("text")).otherwise(F.lit("numeric")) \
        if text_outputs else F.lit("numeric")
    n_values = F.when(kind == "text", F.col("__n_txt")).otherwise(F.col("__n_num")).cast("int")
    # every release reads the refusal, so the check can't be pruned away with an unused column
    refused = F.when(
        n_rows > n_present,
        F.raise_error(F.concat(F.lit("more than one value for cell "), F.col("cell"),
                               F.lit(" in one sample: the group key repeats"))).cast("boolean"),
    ).otherwise(n_values < F.lit(samples))
    return grouped.select(
        *keys, "cell", kind.alias("kind"),
        n_present.cast("int").alias("n_present"),
        n_values.alias("n_values"),
        refused.alias("refused"),
        F.when(refused | (kind == "text"), F.lit(None)).otherwise(F.col("__var")).alias("var_pop"),
        F.col("__pairs").getField("num").alias("vals"),
        F.col("__pairs").getField("sample_id").alias("sample_ids"),
        F.col("__pairs").getField("txt").alias("txts"),
        "texts",
    )


def lone_unit_stats(results: DataFrame, unit: str, keys: list[str], outputs: list[str], seed: int | str, samples: int) -> DataFrame:
    """The same for numeric groups that hang on one unit each, without a row for each sample.

    Such a group has one value, in the samples that hold its unit, and is refused
    unless these are all samples.
    """
    masked = results.withColumn("__members", member_words(F.col(unit), seed, samples)).where("exists(__members, w -> w <> 0)")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).cast("double").alias("num")) for c in outputs]))
    # the masks are read above the explode, because Spark would else hash the unit again for each sample
    held = F.expr(f"filter(sequence(0, {samples - 1}), s -> {holds('__members', 's')})")
    found = masked.select(*keys, "__members", cells.alias("__c")).select(*keys, "__c.*", held.alias("sample_ids"))
    n_present = F.size("sample_ids")
    n_values = F.when(F.col("num").isNull(), 0).otherwise(n_present)
    return found.select(
        *keys, "cell", F.lit("numeric").alias("kind"), n_present.alias("n_present"), n_values.alias("n_values"), (n_values < samples).alias("refused"),
        F.when(n_values == samples, 0.0).alias("var_pop"), F.array_repeat("num", n_present).alias("vals"), "sample_ids",
        F.array_repeat(F.lit(None).cast("string"), n_present).alias("txts"), F.array().cast("array<string>").alias("texts"))


def first_samples(stats: DataFrame, keys: list[str], outputs: list[str],
                  text_outputs: list[str] = (), samples: int = 5) -> DataFrame:
    """Answers of samples 0 to ``samples - 1`` in the query's shape, before noise.

    One row per (sample_id, group) that occurs in the sample: what the query
    returns over that sample alone, kept for inspection next to the release.
    """
    text_outputs = set(text_outputs)
    rows = (stats.select(*keys, "cell", F.explode(F.arrays_zip("sample_ids", "vals", "txts")).alias("__v"))
            .where(F.col("__v.sample_ids") < F.lit(samples)))
    aggs = [F.first(F.when(F.col("cell") == c, F.col("__v.txts" if c in text_outputs else "__v.vals")),
                    ignorenulls=True).alias(c) for c in outputs]
    return rows.groupBy(F.col("__v.sample_ids").alias("sample_id"), *keys).agg(*aggs)


def with_scale(stats: DataFrame, mi: float | Column) -> DataFrame:
    """Noise variance of each numeric cell: var_pop / (2 * mi); null when refused."""
    mi_col = mi if isinstance(mi, Column) else F.lit(float(mi))
    return stats.withColumn("scale", F.col("var_pop") / (F.lit(2.0) * mi_col))


def value_arrays(stats: DataFrame, keys: list[str], samples: int) -> DataFrame:
    """Full per-sample value arrays: element s is the value in sample s, null if absent."""
    by_sample = F.map_from_arrays("sample_ids", "vals")
    return stats.select(
        *keys, "cell",
        F.transform(F.sequence(F.lit(0), F.lit(samples - 1)),
                    lambda s: F.element_at(by_sample, s)).alias("values"),
        F.col("n_values"),
    )


def template(lifted: DataFrame, keys: list[str]) -> DataFrame:
    """All groups found in any sample, with the first sample and number of samples holding each.

    The set of groups is published without noise.
    """
    return lifted.groupBy(*keys).agg(
        F.min("sample_id").cast("int").alias("first_sample"),
        F.countDistinct("sample_id").cast("int").alias("n_samples"),
    )
