"""Runs keep their own outputs, and changed tables are never answered from old ones."""

import shutil
import threading

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tessera.operators.cells import cell_stats, to_cells
from tessera.operators.timing import slowdown_penalty
from tessera.plans.batch import benchmark_comparison, exact_batch_run, private_batch_run, run_query_releases
from tessera.plans.catalog import evaluation_laplace_error, timing_benchmark_summary
from tessera.plans.runner import RunSettings
from tessera.session import run_dir, side_by_side
from tessera.sources.results import read_csv, write_csv


def test_run_folder_follows_the_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "shoppers.parquet"))
    before = run_dir(spark, str(tmp_path), "job")
    assert run_dir(spark, str(tmp_path), "job") == before
    spark.range(4).write.mode("append").parquet(str(tmp_path / "shoppers.parquet"))
    assert run_dir(spark, str(tmp_path), "job") != before


def test_repeated_group_stops_even_if_only_the_refusal_is_read(spark):
    lifted = spark.createDataFrame([(0, "a", 1.0), (0, "a", 2.0)], "sample_id int, g string, v double")
    stats = cell_stats(to_cells(lifted, ["g"], ["v"]), ["g"], 1)
    with pytest.raises(Exception, match="the group key repeats"):
        stats.select("refused").collect()


def test_single_null_comes_back_from_csv(spark, tmp_path):
    write_csv(spark.createDataFrame([(None,), (1.5,)], "v double"), str(tmp_path / "one"))
    write_csv(spark.createDataFrame([(None, "a")], "v double, w string"), str(tmp_path / "two"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "one")).collect()), key=repr) == [("1.5",), (None,)]
    assert read_csv(spark, str(tmp_path / "two")).collect() == [(None, "a")]


def test_exact_batch_counts_a_single_null_row(spark, sf001, tmp_path):
    rows = {r["query"]: r["rows"] for r in exact_batch_run(spark, sf001, str(tmp_path)).collect()}
    assert rows["base_q17"] == rows["base_q19"] == 1


def test_exact_batch_keeps_results_that_it_had_no_time_to_note(spark, sf001, tmp_path):
    first = exact_batch_run(spark, sf001, str(tmp_path / "first")).collect()
    shutil.copytree(tmp_path / "first" / "results", tmp_path / "second" / "results")  # as if stopped before any was noted
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "second").rglob("*.csv")}
    assert same_rows(exact_batch_run(spark, sf001, str(tmp_path / "second")).collect(), first)
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "second").rglob("*.csv") if "results" in p.parts} == written


def test_laplace_error_of_the_missing_priority(spark, sf001):
    found = evaluation_laplace_error(spark, sf001)
    assert found.where("query = 'q04'").where(F.col("rel_error").isNull()).count() == 0


class WithoutCountries:
    """The given tables, but with no country."""

    def __init__(self, tables):
        self.tables = tables

    def __getitem__(self, name):
        return self.tables[name].limit(0) if name == "countries" else self.tables[name]

    __getattr__ = __getitem__


def test_batch_of_a_query_without_cells_runs_every_step(spark, tables, tmp_path):
    """No maker lies in a country that doesn't exist, so nothing is found in any sample."""
    timer = {}
    assert run_query_releases(spark, WithoutCountries(tables), "q21", str(tmp_path), [0.125], RunSettings(), trials=3, timer=timer) == [("q21", 0.125, 0, 0)]
    assert all(timer[step] > 0 for step in ("step1", "step2", "step3"))


def test_jobs_side_by_side_wait_for_each_other(spark):
    """Each of the two jobs ends only once the other has begun."""
    both = threading.Barrier(2, timeout=20)
    assert sorted(side_by_side(spark, both.wait, both.wait)) == [0, 1]


def test_benchmark_summary_is_written(spark, sf001):
    summary = timing_benchmark_summary(spark, sf001)
    folder = run_dir(spark, sf001, "benchmark_summary")
    assert spark.read.json(f"{folder}/json").count() == summary.count() > 0
    assert spark.read.csv(f"{folder}/tsv", sep="\t", header=True).columns == summary.columns


def test_private_batch_resumes_and_names_its_queries(spark, tables, sf001, tmp_path):
    small = {"names": ("q06",), "settings": RunSettings(samples=4), "trials": 3}
    first = private_batch_run(spark, sf001, str(tmp_path), mis=[0.5], **small).collect()
    both = private_batch_run(spark, sf001, str(tmp_path), mis=[0.5, 1.0], **small).collect()
    assert [(r["query"], r["mi"], r["cells"]) for r in first] == [("priv_q06", 0.5, 1)]
    assert {(r["query"], r["mi"]) for r in both} == {("priv_q06", 0.5), ("priv_q06", 1.0)}


def test_comparison_comes_from_its_log(spark, sf001, tmp_path):
    found = benchmark_comparison(spark, sf001, str(tmp_path), trials_per_query=2, names=("q06", "q12"), scale_factor=0.01).collect()
    log = spark.read.parquet(str(tmp_path / "timings"))
    assert [r["query"] for r in found] == ["Q6", "Q12"]
    assert log.count() == 2 * (2 * 3 + 1)
    slower = {r["query"]: r["penalty"] for r in slowdown_penalty(log).collect()}
    for r in found:
        assert min(r["step1"], r["step2"], r["step3"], r["exact_time"]) > 0
        assert r["total"] == pytest.approx(r["step1"] + r["step2"] + r["step3"])
        assert r["penalty"] == pytest.approx(r["total"] / r["exact_time"]) == slower[r["query"]]
    assert spark.read.csv(str(tmp_path / "comparison_tsv"), sep="\t", header=True).count() == 2
