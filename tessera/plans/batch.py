"""Batch jobs: typed ingest, exact and private batch runs, and the timed benchmark.

Every output folder is replaced whole by Spark's commit protocol. Batch runs
resume after a stop: a run appends one row per finished unit of work to a
done log, and a rerun skips what the log names. Step times are appended to
a timing log in the ``run_timings`` layout.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.release import DEFAULT_TRIALS, MI_SWEEP, reassemble, reassemble_arrays, release_trials, with_mi
from tessera.operators.timing import BENCHMARK_MI, benchmark_summary, slowdown_penalty
from tessera.plans.exact import EXACT_QUERIES, exact_query
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import RunSettings, materialized_stats, persist_membership, query_folder, template_from_stats
from tessera.session import side_by_side
from tessera.sources.results import is_complete, read_csv, read_parquet, write_csv, write_json, write_parquet, write_tsv
from tessera.sources.tables import TABLE_NAMES, Tables, read_table

TIMING_SCHEMA = ("experiment string, step string, label string, elapsed_time double, scale_factor double, "
                 "max_mi double, trial int, logged_at timestamp_ntz")


def append_timings(spark: SparkSession, path: str, rows: Sequence[tuple]) -> None:
    """Append timing rows (experiment, step, label, seconds, scale_factor, max_mi, trial)."""
    now = dt.datetime.now()
    df = spark.createDataFrame([(*r, now) for r in rows], TIMING_SCHEMA)
    df.write.mode("append").parquet(path)


def _done(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if is_complete(spark, path):
        return read_parquet(spark, path)
    return spark.createDataFrame([], schema)


def _append_done(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


# Ingest ----------------------------------------------------------------------------


def without_copies(table: DataFrame, path: str) -> DataFrame:
    """``table`` with one of each set of exact copies.

    The hashes of rows that come more than once are written to ``path``. Only rows with
    such a hash are compared as a whole, so most rows stay where they are read.
    """
    marked = table.withColumn("__row", F.xxhash64(*table.columns))
    write_parquet(marked.groupBy("__row").count().where("count > 1").select("__row"), path)
    repeated = read_parquet(table.sparkSession, path)
    once, again = (marked.join(repeated, "__row", kind).select(table.columns) for kind in ("left_anti", "left_semi"))
    return once.union(again.distinct())


def ingest_typed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the nine tables with declared types, drop exact copies, quarantine orphan lines.

    Writes ``out_dir/clean/<table>`` per table and ``out_dir/quarantine/purchase_lines``
    (the orphan lines with a reason) and returns the counts per table. The keys of the
    missing purchases go to ``out_dir/quarantine/missing_purchases``; there are few, so
    that the orphan lines are found without moving all others. ``out_dir/copies/<table>``
    has the hashes of repeated rows.
    """
    raw = {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}
    rows = []
    for name, table in raw.items():
        clean, quarantined = table, 0
        if name == "purchase_lines":
            arrived = read_parquet(spark, f"{out_dir}/clean/purchases").select(F.col("o_orderkey").alias("__key")).hint("merge")
            missing, orphans = f"{out_dir}/quarantine/missing_purchases", f"{out_dir}/quarantine/{name}"
            write_parquet(table.select("l_orderkey").distinct().join(arrived, F.col("l_orderkey") == F.col("__key"), "left_anti"), missing)
            keys = read_parquet(spark, missing).withColumnRenamed("l_orderkey", "__key")
            found = table.join(keys, F.col("l_orderkey").eqNullSafe(F.col("__key")), "left_semi").distinct()
            write_parquet(found.withColumn("reason", F.lit("purchase never arrived: no purchases row with this o_orderkey")), orphans)
            quarantined = read_parquet(spark, orphans).count()
            clean = table.join(keys, F.col("l_orderkey").eqNullSafe(F.col("__key")), "left_anti")
        path = f"{out_dir}/clean/{name}"
        write_parquet(without_copies(clean, f"{out_dir}/copies/{name}"), path)
        rows_read, written = table.count(), read_parquet(spark, path).count()
        rows.append((name, rows_read, rows_read - quarantined - written, quarantined, written))
    return spark.createDataFrame(rows, "table string, rows_read bigint, copies_dropped bigint, "
                                       "rows_quarantined bigint, rows_written bigint")


# Exact batch ----------------------------------------------------------------------------

EXACT_DONE_SCHEMA = "query string, rows bigint"


def exact_batch_run(spark: SparkSession, data_dir: str, out_dir: str, scale_factor: float | None = None) -> DataFrame:
    """Run the 22 exact queries, one CSV result per query; a rerun leaves finished results as they are."""
    tables = Tables(spark, data_dir)
    done_path = f"{out_dir}/done"
    finished = {r["query"] for r in _done(spark, done_path, EXACT_DONE_SCHEMA).collect()}
    for number in EXACT_QUERIES:
        name = f"base_q{number:02d}"
        path = f"{out_dir}/results/{name}"
        if is_complete(spark, path):
            if name not in finished:  # the run stopped before it could note this result
                _append_done(spark, done_path, [(name, read_csv(spark, path).count())], EXACT_DONE_SCHEMA)
            continue
        t0 = time.perf_counter()
        seen = Observation()
        write_csv(exact_query(spark, tables, number).observe(seen, F.count(F.lit(1)).alias("rows")), path)
        elapsed = time.perf_counter() - t0
        rows = seen.get["rows"]
        append_timings(spark, f"{out_dir}/timings",
                       [(f"exact-q{number:02d}", "exact", "run_query", elapsed, scale_factor, None, 0)])
        _append_done(spark, done_path, [(name, rows)], EXACT_DONE_SCHEMA)
    return read_parquet(spark, done_path).groupBy("query").agg(F.max("rows").alias("rows"))


# Private batch -----------------------------------------------------------------------------

PRIVATE_DONE_SCHEMA = "query string, mi double, cells bigint, refused_cells bigint"


def _write_by_mi(df: DataFrame, path: str, fmt: str) -> None:
    """Replace only the ``mi`` partitions present in ``df``."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mi"))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def run_query_releases(spark: SparkSession, tables: Tables, name: str, root: str, mis: Sequence[float],
                       settings: RunSettings, trials: int = DEFAULT_TRIALS, reuse_cells: bool = True,
                       timer: dict | None = None) -> list[tuple]:
    """Cells, releases for every bound in ``mis`` and reassembled results of one private query.

    Returns (query, mi, cells, refused_cells) per bound.
    """
    query = PRIVATE_QUERIES[name]
    keys, outputs, texts = list(query.keys), list(query.outputs), list(query.text_outputs)
    folder = query_folder(root, query, settings)
    t0 = time.perf_counter()
    _, (_, stats) = side_by_side(
        spark,
        lambda: persist_membership(spark, tables, query.unit, settings, root, reuse=reuse_cells),
        lambda: materialized_stats(spark, tables, query, root, settings, reuse=reuse_cells, with_membership=False))
    refusals = stats.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("refused").cast("bigint")).alias("r"))
    counts, _ = side_by_side(spark, refusals.first, lambda: write_parquet(template_from_stats(stats, keys), f"{folder}/template"))
    n_cells, n_refused = counts["n"], counts["r"] or 0
    t1 = time.perf_counter()
    releases = release_trials(with_mi(stats, mis), keys, query.name, settings.seed, F.col("mi"), trials)
    _write_by_mi(releases, f"{folder}/releases", "parquet")
    t2 = time.perf_counter()
    # the schema is given because a query without cells leaves no file to read it from
    written = spark.read.schema(releases.schema).parquet(f"{folder}/releases").where(F.col("mi").isin(*[float(m) for m in mis]))
    arrays = reassemble_arrays(written.withColumn("__k", F.col("mi")), ["__k", *keys], outputs, texts).withColumnRenamed("__k", "mi")
    first = reassemble(written.where(F.col("trial") == 0), keys, outputs, texts, extra_keys=["mi"])
    side_by_side(spark, lambda: _write_by_mi(arrays, f"{folder}/result_json", "json"), lambda: _write_by_mi(first, f"{folder}/result_csv", "csv"))
    t3 = time.perf_counter()
    if timer is not None:
        timer.update(step1=t1 - t0, step2=t2 - t1, step3=t3 - t2)
    return [(name, float(m), n_cells, n_refused) for m in mis]


def resumed_settings(spark: SparkSession, path: str) -> RunSettings:
    """Settings with the secret seed that an earlier start of the run wrote to ``path``, or with a new one."""
    if is_complete(spark, path):
        return RunSettings(seed=read_parquet(spark, path).first()["seed"])
    settings = RunSettings()
    write_parquet(spark.createDataFrame([(settings.seed,)], "seed string"), path)
    return settings


RESCALED_SUFFIX = "_rescaled"
BATCH_QUERIES = (*PRIVATE_QUERIES, "q01" + RESCALED_SUFFIX)


def private_batch_run(spark: SparkSession, data_dir: str, out_dir: str, mis: Sequence[float] = MI_SWEEP,
                      names: Sequence[str] = BATCH_QUERIES, settings: RunSettings | None = None,
                      trials: int = DEFAULT_TRIALS) -> DataFrame:
    """Every private query for every bound, one membership per unit kind; resumes after a stop.

    A name ending in ``_rescaled`` runs that query with sums and counts
    doubled before noise.
    """
    tables = Tables(spark, data_dir)
    settings = settings or resumed_settings(spark, f"{out_dir}/secret")
    done_path = f"{out_dir}/done"
    finished = {(r["query"], r["mi"]) for r in _done(spark, done_path, PRIVATE_DONE_SCHEMA).collect()}
    for name in names:
        missing = [float(m) for m in mis if (name, float(m)) not in finished]
        if not missing:
            continue
        timer: dict = {}
        base = name[:-len(RESCALED_SUFFIX)] if name.endswith(RESCALED_SUFFIX) else name
        run_settings = replace(settings, rescale=True) if base != name else settings
        rows = run_query_releases(spark, tables, base, f"{out_dir}/runs", missing, run_settings, trials, timer=timer)
        rows = [(name, *r[1:]) for r in rows]
        experiment = f"{name}-batch"
        append_timings(spark, f"{out_dir}/timings",
                       [(experiment, step, "batch", secs, None, None, 0) for step, secs in timer.items()])
        _append_done(spark, done_path, rows, PRIVATE_DONE_SCHEMA)
    return (read_parquet(spark, done_path).groupBy(F.concat(F.lit("priv_"), "query").alias("query"), "mi")
            .agg(F.max("cells").alias("cells"), F.max("refused_cells").alias("refused_cells")))


# Benchmark ------------------------------------------------------------------------------------

BENCHMARK_QUERIES = ("q01", "q03", "q04", "q05", "q06", "q07", "q08", "q09", "q12", "q13", "q14", "q15",
                     "q17", "q19", "q20", "q21", "q22")


def timed_trials(spark: SparkSession, tables: Tables, out_dir: str, names: Sequence[str], trials: int, mi: float,
                 scale_factor: float | None, exact: bool = False) -> DataFrame:
    """Run private queries, with ``exact`` their exact counterparts once each too, and log every timed stage.

    Stage 1: membership, lifted evaluation and cells; stage 2: scale, refusal
    and 1000 releases per cell; stage 3: reassembly and writing. Every stage
    is recomputed in every trial. Returns this run's rows of the log.
    """
    log, scale = f"{out_dir}/timings", f"sf{scale_factor or 1:g}"
    run_label = f"run-{dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}"
    for name in names:
        for trial in range(trials):
            timer: dict = {}
            run_query_releases(spark, tables, name, f"{out_dir}/runs", [mi], RunSettings(), DEFAULT_TRIALS,
                               reuse_cells=False, timer=timer)
            append_timings(spark, log, [(f"{name}-customer-{scale}", step, run_label, secs, scale_factor,
                                         mi if step == "step2" else None, trial)
                                        for step, secs in timer.items()])
        if exact:
            t0 = time.perf_counter()
            exact_query(spark, tables, int(name[1:])).write.format("noop").mode("overwrite").save()
            append_timings(spark, log, [(f"exact-{name}-{scale}", "exact", run_label, time.perf_counter() - t0, scale_factor, None, 0)])
    return read_parquet(spark, log).where(F.col("label") == run_label)


def _reported(table: DataFrame, path: str) -> DataFrame:
    """Write a small table as JSON and tab-separated text, and read it back."""
    write_json(table, f"{path}_json")
    write_tsv(table, f"{path}_tsv")
    return table.sparkSession.read.schema(table.schema).json(f"{path}_json")


def benchmark_run(spark: SparkSession, data_dir: str, out_dir: str, trials_per_query: int = 3,
                  names: Sequence[str] = BENCHMARK_QUERIES, mi: float = BENCHMARK_MI,
                  scale_factor: float | None = None) -> DataFrame:
    """Mean seconds of the three stages of each shopper-unit private query, and their total."""
    log = timed_trials(spark, Tables(spark, data_dir), out_dir, names, trials_per_query, mi, scale_factor)
    summary = benchmark_summary(log, mi).orderBy("rank").select("query", "step1", "step2", "step3", "total")
    return _reported(summary, f"{out_dir}/summary")


def benchmark_comparison(spark: SparkSession, data_dir: str, out_dir: str, trials_per_query: int = 3,
                         names: Sequence[str] = BENCHMARK_QUERIES, mi: float = BENCHMARK_MI,
                         scale_factor: float | None = None) -> DataFrame:
    """The same with the seconds of the exact query, and how many times slower the private one is."""
    log = timed_trials(spark, Tables(spark, data_dir), out_dir, names, trials_per_query, mi, scale_factor, exact=True)
    slower = slowdown_penalty(log, mi).select("query", "exact_time", "penalty")
    compared = benchmark_summary(log, mi).join(slower, "query").orderBy("rank")
    return _reported(compared.select("query", "step1", "step2", "step3", "total", "exact_time", "penalty"), f"{out_dir}/comparison")
