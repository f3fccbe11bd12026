import math

from pyspark.sql import functions as F

from tessera.operators.evaluate import cell_errors, rank_agreement, refusal_rates, set_overlap


def test_cell_errors_brute_force(spark):
    exact = spark.createDataFrame([("q", "a", "x", 10.0, 2.0), ("q", "b", "x", 0.0, 2.0), ("q", "c", "x", 4.0, 1.0)],
                                  "query string, group string, column string, t double, factor double")
    rel = [("q", 0.5, "a", "x", t, 5.0 + t) for t in range(3)] + [("q", 0.5, "b", "x", t, 1.0) for t in range(3)]
    releases = spark.createDataFrame(rel, "query string, mi double, group string, column string, trial int, release double")
    got = {r["group"]: r for r in cell_errors(exact.withColumn("label", F.col("group")), releases, [0.5], 3).collect()}
    want_a = sum(100 * abs(2 * (5.0 + t) - 10.0) / 10.0 for t in range(3)) / 3
    assert math.isclose(got["a"]["rel_error"], want_a) and not got["a"]["refused"]
    assert got["b"]["rel_error"] is None
    assert got["c"]["rel_error"] is None and got["c"]["refused"]
    (rate,) = refusal_rates(cell_errors(exact.withColumn("label", F.col("group")), releases, [0.5], 3)).collect()
    assert (rate["cells"], rate["refused"]) == (3, 1)


def test_set_overlap_brute_force(spark):
    exact = spark.createDataFrame([("n", "a"), ("n", "b"), ("n", "c")], "cell string, value string")
    rel = [(1.0, "n", 0, 0, "a"), (1.0, "n", 1, 0, "b"), (1.0, "n", 0, 1, "z"), (1.0, "n", 1, 1, None),
           (1.0, "n", 0, 2, "a"), (1.0, "n", 1, 2, "a")]
    releases = spark.createDataFrame(rel, "mi double, cell string, rank int, trial int, release string")
    sets = {0: {"a", "b"}, 1: {"z"}, 2: {"a"}}
    a = {"a", "b", "c"}
    want = 100 * sum(len(r & a) / len(r | a) for r in sets.values()) / 3
    (row,) = set_overlap(exact, releases).collect()
    assert math.isclose(row["iou"], want)


def test_rank_agreement_brute_force(spark):
    exact = spark.createDataFrame([(0, "a"), (1, "b")], "rank int, s_name string")
    rel = [(0.5, 0, "s_name", t, "a" if t < 3 else "x") for t in range(4)] + [
        (0.5, 1, "s_name", t, None) for t in range(4)]
    releases = spark.createDataFrame(rel, "mi double, rank int, cell string, trial int, release string")
    got = {r["rank"]: r["agreement"] for r in rank_agreement(exact, releases, ["s_name"], 4, [0.5]).collect()}
    assert got == {0: 75.0, 1: None}


def test_set_overlap_counts_trials_that_released_nothing(spark):
    exact = spark.createDataFrame([("name", "a")], "cell string, value string")
    releases = spark.createDataFrame([], "mi double, cell string, trial int, release string")
    grid = spark.createDataFrame([(1.0, cell, trial) for cell in ("name", "none") for trial in range(3)], "mi double, cell string, trial int")
    assert {r.cell: r.iou for r in set_overlap(exact, releases, grid).collect()} == {"name": 0.0, "none": None}
