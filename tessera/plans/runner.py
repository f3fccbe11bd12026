"""Run one private query end to end and persist every stage.

Stages: (1) membership and lifted evaluation into per-cell sample values;
(2) noise scale, refusal and releases; (3) reassembly into the query's
shape. Each stage is written to the run folder and read back, which cuts
the lineage: a lost executor never forces the lifted query to run again.
"""

from __future__ import annotations

import hashlib
import secrets
import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import cell_stats, first_samples, lone_unit_stats, to_cells
from tessera.operators.release import DEFAULT_MI, reassemble, reassemble_arrays, release_cells, release_trials
from tessera.operators.sampling import DEFAULT_SAMPLES, Sampler, UnitKind, membership_masks
from tessera.plans.private import PRIVATE_QUERIES, PrivateQuery
from tessera.sources.results import (is_complete, read_parquet, write_csv, write_csv_per_value, write_json,
                                     write_parquet)
from tessera.sources.tables import Tables


@dataclass(frozen=True)
class RunSettings:
    """How samples are drawn. Without a seed a secret one is made: who knows the seed can take the noise off a release."""

    samples: int = DEFAULT_SAMPLES
    seed: int | str | None = None
    complementary: bool = False
    rescale: bool = False

    def __post_init__(self) -> None:
        if self.seed is None:
            object.__setattr__(self, "seed", secrets.token_hex(16))

    @property
    def draw(self) -> str:
        """Name of the draw in paths; a secret seed can't be found from it."""
        kind = "complementary" if self.complementary else "independent"
        return f"samples={self.samples}/drawn={hashlib.sha256(f'draw {self.seed}'.encode()).hexdigest()[:16]}/kind={kind}"


#: A public seed, for results that are never published: evaluations, audits, tests and repeatable examples.
REPEATABLE = RunSettings(seed=42)


def sampler_for(spark: SparkSession, tables: Tables, unit: UnitKind, settings: RunSettings) -> Sampler:
    return Sampler(spark, unit, tables[unit.table], settings.seed, settings.samples, settings.complementary)


def lifted(spark: SparkSession, tables: Tables, query: PrivateQuery, settings: RunSettings) -> DataFrame:
    """Per-sample result of ``query``: one row per (sample_id, group)."""
    df = query.build(tables, sampler_for(spark, tables, query.unit, settings))
    for key, typ in query.key_types.items():
        df = df.withColumn(key, F.col(key).cast(typ))
    if settings.rescale:
        for c in query.sums:
            df = df.withColumn(c, F.col(c) * F.lit(2.0))
    return df


def stats_by_unit(sampler: Sampler, results: DataFrame, unit: str, keys: list[str], outputs: list[str]) -> DataFrame:
    """Cells from results over single units, of which only groups with several units are repeated for each sample."""
    groups = results.groupBy(*keys).agg(F.collect_list(F.struct(unit, *outputs)).alias("__parts"))
    lone = groups.where(F.size("__parts") == 1).select(*keys, F.col("__parts")[0].alias("__part")).select(*keys, "__part.*")
    parts = groups.where(F.size("__parts") > 1).select(*keys, F.explode("__parts").alias("__part")).select(*keys, "__part.*")
    lifted = sampler.restrict(parts, unit, units_checked=True).groupBy("sample_id", *keys).agg(*[F.sum(c).alias(c) for c in outputs])
    return lone_unit_stats(lone, unit, keys, outputs, sampler.seed, sampler.samples).unionByName(
        cell_stats(to_cells(lifted, keys, outputs), keys, sampler.samples))


def stats_of(spark: SparkSession, tables: Tables, query: PrivateQuery, settings: RunSettings) -> DataFrame:
    """Cells of ``query`` with presence, refusal, variance and sample values."""
    keys = list(query.keys)
    if query.by_unit and not (settings.rescale or settings.complementary):
        return stats_by_unit(sampler_for(spark, tables, query.unit, settings), query.by_unit(tables), query.unit.key, keys, list(query.outputs))
    cells = to_cells(lifted(spark, tables, query, settings), keys, list(query.outputs), list(query.text_outputs))
    return cell_stats(cells, keys, settings.samples, list(query.text_outputs))


def seed_record(membership_path: str) -> str:
    """Where the seed, sample count and kind of draw of a persisted membership are kept, apart from all results."""
    return membership_path.replace("/membership/", "/membership_seeds/")


def persist_membership(spark: SparkSession, tables: Tables, unit: UnitKind, settings: RunSettings,
                       folder: str, reuse: bool = True) -> str:
    """Write one row for each unit with the mask of its samples, and the seed that drew them; with ``reuse`` keep a finished one."""
    kind = "complementary" if settings.complementary else "independent"
    path = f"{folder}/membership/unit={unit.name}/{settings.draw}"
    if not (reuse and is_complete(spark, path)):
        rows = membership_masks(tables[unit.table], unit.key, settings.samples, settings.seed, settings.complementary)
        record = (unit.name, kind, str(settings.seed), settings.samples)
        write_parquet(spark.createDataFrame([record], "unit string, draw string, seed string, samples int"), seed_record(path))
        write_parquet(rows, path)
    return path


@dataclass
class PrivateRun:
    """Outputs of one private query run; paths point into the run folder."""

    query: PrivateQuery
    folder: str
    membership: str
    stats: str
    template: str
    result: str
    timings: dict

    def result_frame(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.result)


def template_from_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """All groups found in any sample: first sample holding each and the number of samples."""
    return stats.groupBy(*keys).agg(
        F.min(F.element_at("sample_ids", 1)).cast("int").alias("first_sample"),
        F.max("n_present").cast("int").alias("n_samples"))


def query_folder(root: str, query: PrivateQuery, settings: RunSettings) -> str:
    scaled = "/rescaled" if settings.rescale else ""
    return f"{root}/{query.name}{scaled}/{settings.draw}"


def materialized_stats(spark: SparkSession, tables: Tables, query: PrivateQuery, root: str, settings: RunSettings, reuse: bool = False,
                       with_membership: bool = True) -> tuple[str, DataFrame]:
    """Per-cell sample values, presence and refusal, written once and read back.

    With ``reuse`` a finished earlier write (same query, samples, seed and
    draw) is read instead of recomputed. Without it the cells get a folder of
    their own, so that results that are still open keep theirs. The membership is
    written too if it is missing, unless the caller does that (``with_membership`` False).
    """
    path = f"{query_folder(root, query, settings)}/cells" + ("" if reuse else f"-{uuid4().hex}")
    if not (reuse and is_complete(spark, path)):
        if with_membership:
            persist_membership(spark, tables, query.unit, settings, root)
        write_parquet(stats_of(spark, tables, query, settings), path)
    return path, read_parquet(spark, path)


def run_private(spark: SparkSession, tables: Tables, query: PrivateQuery, root: str,
                mi: float = DEFAULT_MI, settings: RunSettings | None = None, trials: int = 0,
                reuse_cells: bool = False) -> PrivateRun:
    """Run ``query`` privately and write membership, template, cells and result.

    Membership is written under ``root`` and shared by all queries of a unit
    kind; the query's own outputs go to a new folder for each run. With
    ``trials`` > 0 the releases of every cell are also written as arrays
    (JSON) next to the first release (CSV), the evaluation form of a result.
    """
    settings = settings or RunSettings()
    keys, outputs, texts = list(query.keys), list(query.outputs), list(query.text_outputs)
    folder = f"{query_folder(root, query, settings)}/runs/{uuid4().hex}"
    times = {}
    t0 = time.perf_counter()
    member_path = persist_membership(spark, tables, query.unit, settings, root)
    stats_path, stats = materialized_stats(spark, tables, query, root, settings, reuse=reuse_cells)
    template_path = f"{folder}/template"
    write_parquet(template_from_stats(stats, keys), template_path)
    times["step1"] = time.perf_counter() - t0
    # inspection copies, not timed: the template and the answers of the first five samples
    template_rows = read_parquet(spark, template_path)
    write_csv(template_rows.orderBy(*keys) if keys else template_rows, f"{folder}/template_csv")
    write_csv_per_value(first_samples(stats, keys, outputs, texts), f"{folder}/samples_csv", "sample_id", keys)

    t0 = time.perf_counter()
    releases_path = f"{folder}/releases/mi={mi}"
    if trials:
        write_parquet(release_trials(stats, keys, query.name, settings.seed, mi, trials), releases_path)
        first = read_parquet(spark, releases_path).where(F.col("trial") == 0)
    else:
        write_parquet(release_cells(stats, keys, query.name, settings.seed, mi), releases_path)
        first = read_parquet(spark, releases_path)
    times["step2"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    result_path = f"{folder}/result/mi={mi}"
    result = reassemble(first, keys, outputs, texts)
    order = [F.col(k).asc_nulls_last() for k in keys]
    write_parquet(result.orderBy(*order) if keys else result, result_path)
    write_csv(read_parquet(spark, result_path).orderBy(*order) if keys else read_parquet(spark, result_path),
              f"{folder}/result_csv/mi={mi}")
    if trials:
        arrays = reassemble_arrays(read_parquet(spark, releases_path), keys, outputs, texts)
        write_json(arrays, f"{folder}/result_json/mi={mi}")
    times["step3"] = time.perf_counter() - t0
    return PrivateRun(query, folder, member_path, stats_path, template_path, result_path, times)


def private_result(spark: SparkSession, data_dir: str, name: str, root: str, mi: float = DEFAULT_MI,
                   settings: RunSettings | None = None) -> DataFrame:
    """Released result of the named private query over the tables in ``data_dir``."""
    tables = Tables(spark, data_dir)
    run = run_private(spark, tables, PRIVATE_QUERIES[name], root, mi, settings)
    return run.result_frame(spark)
