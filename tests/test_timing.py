import os

import pytest

from conftest import duck, same_rows
from tessera.operators import timing
from tessera.sources.tables import Tables

PAIRS = [
    (timing.merge_lines, timing.MERGED_TIMING_LINES_SQL),
    (timing.step_means, timing.STEP_MEANS_SQL),
    (timing.benchmark_summary, timing.BENCHMARK_SUMMARY_SQL),
    (timing.slowdown_penalty, timing.SLOWDOWN_PENALTY_SQL),
    (timing.experiment_order, timing.EXPERIMENT_ORDER_SQL),
    (timing.mi_values, timing.MI_VALUES_SQL),
    (timing.numeric_histograms, timing.NUMERIC_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rollups_match_reference_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    log = Tables(spark, folder).run_timings
    con = duck(folder)
    for fn, sql in PAIRS:
        assert same_rows(fn(log).collect(), con.execute(sql).fetchall()), fn.__name__


def test_histogram_edges_and_constant_column(spark):
    # made-up timing rows: one elapsed value on each bin edge, a constant scale factor
    rows = [("e", "step1", "x", float(v), 1.0, None, 0, None) for v in range(11)]
    log = spark.createDataFrame(rows, "experiment string, step string, label string, elapsed_time double, "
                                      "scale_factor double, max_mi double, trial int, logged_at timestamp_ntz")
    hist = {(r["column"], r["bin"]): r["count"] for r in timing.numeric_histograms(log).collect()}
    assert [hist[("elapsed_time", b)] for b in range(10)] == [2] + [1] * 9
    assert hist[("scale_factor", 0)] == 11 and sum(hist[("scale_factor", b)] for b in range(10)) == 11
    assert not any(c == "max_mi" for c, _ in hist)


def test_step_means_count_copies_once(spark):
    # made-up log: a line logged twice, a trial whose times are all null
    rows = [("q01-customer-sf1", "step1", "a", 2.0, 1.0, None, 0, None)] * 2 + [
        ("q01-customer-sf1", "step1", "a", None, 1.0, None, 1, None)]
    log = spark.createDataFrame(rows, "experiment string, step string, label string, elapsed_time double, "
                                      "scale_factor double, max_mi double, trial int, logged_at timestamp_ntz")
    (row,) = timing.step_means(log).collect()
    assert row["step_time"] == 1.0 and row["n_trials"] == 2
