import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tessera.operators.cells import cell_stats, first_samples, to_cells
from tessera.operators.release import reassemble, release_cells, release_trials
from tessera.operators.sampling import SHOPPER, Sampler, membership
from tessera.plans.exact import exact_query
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import REPEATABLE, RunSettings, lifted, run_private, stats_by_unit, stats_of
from tessera.sources.tables import Tables

SMALL = RunSettings(samples=3, seed=7)

# Private query -> (exact query, which tables a sample restricts). Lines are
# restricted to purchases of member shoppers, purchases to member shoppers.
LOOPED = {
    "q01": (1, ("purchase_lines",)),
    "q04": (4, ("purchases",)),
    "q05": (5, ("purchase_lines",)),
    "q06": (6, ("purchase_lines",)),
    "q07": (7, ("purchase_lines",)),
    "q08": (8, ("purchase_lines",)),
    "q09": (9, ("purchase_lines",)),
    "q12": (12, ("purchase_lines",)),
    "q13": (13, ("shoppers",)),
    "q14": (14, ("purchase_lines",)),
    "q19": (19, ("purchase_lines",)),
    "q22": (22, ("shoppers",)),
}


def _sample_tables(spark, folder, members, restricted):
    """Tables of one sample: the named relations keep only rows of member shoppers."""
    t = Tables(spark, folder)
    shoppers = t.shoppers.join(members, "c_custkey", "left_semi")
    purchases = t.purchases.join(shoppers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi")
    lines = t.purchase_lines.join(purchases.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    for name, df in (("shoppers", shoppers), ("purchases", purchases), ("purchase_lines", lines)):
        if name in restricted:
            t._cache[name] = df
    return t


@pytest.mark.parametrize("name", sorted(LOOPED))
def test_lifted_equals_per_sample_loop(spark, sf001, tables, name):
    number, restricted = LOOPED[name]
    query = PRIVATE_QUERIES[name]
    lifted_rows = lifted(spark, tables, query, SMALL)
    rows = membership(tables.shoppers, "c_custkey", SMALL.samples, SMALL.seed)
    cols = [*query.keys, *query.outputs]
    for s in range(SMALL.samples):
        members = rows.where(F.col("sample_id") == s).select("c_custkey")
        t = _sample_tables(spark, sf001, members, restricted)
        plain = exact_query(spark, t, number, top_k=False).select(*cols)
        mine = lifted_rows.where(F.col("sample_id") == s).select(*cols)
        if not query.keys:
            # a scalar query keeps its one row even when a sample has no matching line
            plain = plain.where(F.col(cols[0]).isNotNull())
            mine = mine.where(F.col(cols[0]).isNotNull())
        assert same_rows(mine.collect(), plain.collect()), (name, s)
    tables.register_views()


# The same for queries by rank, and for those whose samples hold purchases.
LOOPED_BY_RANK_OR_PURCHASE = {
    "q15": (15, "purchase_lines"),
    "q20": (20, "purchase_lines"),
    "q04_orders": (4, "purchases"),
    "q12_orders": (12, "purchase_lines"),
    "q14_orders": (14, "purchase_lines"),
    "q15_orders": (15, "purchase_lines"),
}


@pytest.mark.parametrize("name", sorted(LOOPED_BY_RANK_OR_PURCHASE))
def test_ranked_and_purchase_queries_equal_per_sample_loop(spark, sf001, tables, name):
    number, restricted = LOOPED_BY_RANK_OR_PURCHASE[name]
    query = PRIVATE_QUERIES[name]
    columns = [c for c in (*query.keys, *query.outputs) if c != "rank"]
    lifted_rows = lifted(spark, tables, query, SMALL).select("sample_id", *columns).collect()
    rows = membership(tables[query.unit.table], query.unit.key, SMALL.samples, SMALL.seed)
    for s in range(SMALL.samples):
        members = rows.where(F.col("sample_id") == s).select(query.unit.key)
        if query.unit is SHOPPER:
            t = _sample_tables(spark, sf001, members, (restricted,))
        else:
            t, key = Tables(spark, sf001), "o_orderkey" if restricted == "purchases" else "l_orderkey"
            t._cache[restricted] = t[restricted].join(members.toDF(key), key, "left_semi")
        plain = exact_query(spark, t, number, top_k=False).select(*columns).collect()
        assert same_rows([r[1:] for r in lifted_rows if r["sample_id"] == s], plain), (name, s)
    tables.register_views()


def test_all_members_in_one_sample_gives_exact_answer(spark, tables):
    everyone = tables.shoppers.select("c_custkey").withColumn("sample_id", F.lit(0))
    sampler = Sampler(spark, SHOPPER, tables.shoppers, seed=0, samples=1, membership=everyone)
    got = PRIVATE_QUERIES["q13"].build(tables, sampler).drop("sample_id")
    want = exact_query(spark, tables, 13).select("c_count", F.col("custdist").cast("double"))
    assert same_rows(got.collect(), want.collect())


def test_release_bounds_and_refusal(spark, tables, tmp_path):
    run = run_private(spark, tables, PRIVATE_QUERIES["q01"], str(tmp_path / "runs"), settings=REPEATABLE)
    stats = spark.read.parquet(run.stats)
    result = {(r["l_returnflag"], r["l_linestatus"]): r for r in run.result_frame(spark).collect()}
    for cell in stats.collect():
        got = result[(cell["l_returnflag"], cell["l_linestatus"])][cell["cell"]]
        if cell["refused"]:
            assert got is None
            continue
        sigma = math.sqrt(cell["var_pop"] / (2 * 0.5))
        lo, hi = min(cell["vals"]), max(cell["vals"])
        assert lo - 8 * sigma <= got <= hi + 8 * sigma
        if sigma == 0:
            assert got in cell["vals"]
    again = run_private(spark, tables, PRIVATE_QUERIES["q01"], str(tmp_path / "again"), settings=REPEATABLE)
    assert same_rows(again.result_frame(spark).collect(), run.result_frame(spark).collect())


def test_per_purchase_groups_are_all_refused(spark, tables):
    stats = stats_of(spark, tables, PRIVATE_QUERIES["q03"], RunSettings())
    assert stats.count() > 0
    assert stats.where(~F.col("refused")).count() == 0
    groups = stats.select("l_orderkey", "o_orderdate", "o_shippriority").distinct().count()
    assert groups == exact_query(spark, tables, 3, top_k=False).count()


def test_groups_of_one_shopper_have_the_same_cells_without_a_row_for_each_sample(spark, tables):
    query, settings = PRIVATE_QUERIES["q03"], RunSettings(samples=6, seed=3)
    direct = stats_of(spark, tables, query, settings)
    lifted_cells = to_cells(lifted(spark, tables, query, settings), list(query.keys), list(query.outputs))
    want = cell_stats(lifted_cells, list(query.keys), settings.samples)
    assert set(want.columns) == set(direct.columns)
    assert sorted(map(repr, direct.select(want.columns).collect())) == sorted(map(repr, want.collect()))


def test_a_purchase_of_two_shoppers_is_summed_in_each_sample(spark):
    """A repeated purchase key with two owners, made up for the test."""
    sampler = Sampler(spark, SHOPPER, spark.createDataFrame([(1,), (2,), (3,)], "c_custkey long"), seed=5, samples=8)
    rows = spark.createDataFrame([(1, 10, 4.0), (2, 10, 2.0), (3, 11, None)], "c_custkey long, g long, v double")
    found = {r["g"]: dict(zip(r["sample_ids"], r["vals"], strict=True)) for r in stats_by_unit(sampler, rows, "c_custkey", ["g"], ["v"]).collect()}
    held = {(r["c_custkey"], r["sample_id"]) for r in membership(sampler.units, "c_custkey", 8, 5).collect()}
    both = {s: sum(v for c, v in ((1, 4.0), (2, 2.0)) if (c, s) in held) for s in range(8) if (1, s) in held or (2, s) in held}
    assert found == {10: both, 11: {s: None for s in range(8) if (3, s) in held}}


def test_rescaled_sigma_doubles(spark, tables):
    plain = stats_of(spark, tables, PRIVATE_QUERIES["q01"], REPEATABLE)
    scaled = stats_of(spark, tables, PRIVATE_QUERIES["q01"], replace(REPEATABLE, rescale=True))
    keys = ["l_returnflag", "l_linestatus", "cell"]
    joined = plain.select(*keys, F.col("var_pop").alias("a"), F.col("refused").alias("ra")).join(
        scaled.select(*keys, F.col("var_pop").alias("b"), F.col("refused").alias("rb")), keys)
    for r in joined.collect():
        assert r["ra"] == r["rb"]
        if r["a"] is None:
            continue
        if r["cell"].startswith("avg"):
            assert math.isclose(r["a"], r["b"], rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert math.isclose(4 * r["a"], r["b"], rel_tol=1e-9, abs_tol=1e-12)


def test_refusal_by_absence_null_and_zero_variance(spark):
    # made-up lifted rows: group a has one value in every sample, b misses sample 1, c has a null
    rows = [(s, "a", 5.0) for s in range(4)] + [(0, "b", 1.0), (2, "b", 2.0), (3, "b", 3.0)] + \
           [(0, "c", 1.0), (1, "c", None), (2, "c", 2.0), (3, "c", 4.0)]
    df = spark.createDataFrame(rows, "sample_id int, g string, v double")
    stats = cell_stats(to_cells(df, ["g"], ["v"]), ["g"], 4)
    by = {r["g"]: r for r in stats.collect()}
    assert not by["a"]["refused"] and by["a"]["var_pop"] == 0.0
    assert by["b"]["refused"] and by["b"]["n_present"] == 3
    assert by["c"]["refused"] and by["c"]["n_present"] == 4 and by["c"]["n_values"] == 3
    out = {r["g"]: r["v"] for r in reassemble(release_cells(stats, ["g"], "t", 1, 0.5), ["g"], ["v"]).collect()}
    assert out == {"a": 5.0, "b": None, "c": None}


def test_repeated_group_in_one_sample_fails(spark):
    df = spark.createDataFrame([(0, "a", 1.0), (0, "a", 2.0), (1, "a", 1.0)], "sample_id int, g string, v double")
    with pytest.raises(Exception, match="more than one value"):
        cell_stats(to_cells(df, ["g"], ["v"]), ["g"], 2).collect()


def test_text_release_draws_from_values(spark):
    rows = [(s, 0, "n%d" % (s % 3)) for s in range(6)]
    df = spark.createDataFrame(rows, "sample_id int, rank int, name string")
    stats = cell_stats(to_cells(df, ["rank"], ["name"], ["name"]), ["rank"], 6, ["name"])
    rel = release_trials(stats, ["rank"], "t", 1, 0.5, 3000).groupBy("release_txt").count().collect()
    counts = {r["release_txt"]: r["count"] for r in rel}
    assert set(counts) == {"n0", "n1", "n2"}
    assert all(abs(c - 1000) <= 5 * math.sqrt(1000) for c in counts.values())


def test_trial_releases_have_the_stated_spread(spark, tables):
    stats = stats_of(spark, tables, PRIVATE_QUERIES["q04"], RunSettings())
    rel = release_trials(stats, ["o_orderpriority"], "q04", 42, 0.5, 1000)
    summary = rel.where(~F.col("refused")).groupBy("o_orderpriority").agg(
        F.avg("release_num").alias("m"), F.stddev_pop("release_num").alias("sd"), F.first("scale").alias("scale"))
    exact = {r["o_orderpriority"]: r["order_count"] for r in exact_query(spark, tables, 4).collect()}
    for r in summary.collect():
        e = exact[r["o_orderpriority"]] / 2
        assert abs(r["m"] - e) <= 0.8 * math.sqrt(r["scale"]) + 1e-6 * e
        if r["scale"] > 0:
            assert abs(r["sd"] / math.sqrt(2 * r["scale"]) - 1) < 0.2


@pytest.mark.parametrize("name", ["q01", "q20"])
def test_first_samples_are_the_lifted_rows(spark, tables, name):
    query = PRIVATE_QUERIES[name]
    settings = RunSettings(samples=8, seed=7)
    keys, outputs, texts = list(query.keys), list(query.outputs), list(query.text_outputs)
    got = first_samples(stats_of(spark, tables, query, settings), keys, outputs, texts, samples=5)
    want = lifted(spark, tables, query, settings).where(F.col("sample_id") < 5).select(
        F.col("sample_id").cast("int"), *keys,
        *[F.col(c) if c in texts else F.col(c).cast("double") for c in outputs])
    assert got.count() > 0
    assert same_rows(got.select(want.columns).collect(), want.collect())


def test_lines_of_chosen_goods_are_found_in_place(spark, tables, capsys):
    """Also where all goods are too many for a broadcast, lines don't move to find the few chosen ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lifted(spark, tables, PRIVATE_QUERIES["q08"], REPEATABLE).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(l_partkey" not in capsys.readouterr().out
