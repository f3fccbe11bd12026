import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tessera.operators.sampling import PURCHASE, membership
from tessera.plans.plain_sql import (EVERYDAY_QUESTIONS, LATE_PURCHASES, PlainQuery, answer, answer_table, in_one_pass, named_unit_tables,
                                     private_session, sample_by_sample)
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import RunSettings, lifted

SMALL = RunSettings(samples=3, seed=7)
ABOVE_AVERAGE = PlainQuery("above", "SELECT count(*) n FROM purchases WHERE o_totalprice > (SELECT avg(o_totalprice) FROM purchases)", (), ("n",))
LATE_IN_SAMPLE = PlainQuery("late", """
    SELECT o_orderpriority, count(*) order_count FROM purchases
    WHERE o_orderdate >= DATE '1999-07-01' AND o_orderdate < DATE '1999-10-01'
      AND o_orderkey IN (SELECT l_orderkey FROM purchase_lines WHERE l_commitdate < l_receiptdate)
    GROUP BY o_orderpriority""", ("o_orderpriority",), ("order_count",))


def one_pass(spark, tables, query, settings=SMALL):
    own = private_session(spark, tables, query)
    found = in_one_pass(own, query, named_unit_tables(own, query), settings)
    return found and found.select("sample_id", *query.keys, *query.outputs)


def each_sample(spark, tables, query, folder, settings=SMALL):
    own = private_session(spark, tables, query)
    found = sample_by_sample(own, query, named_unit_tables(own, query), str(folder), settings)
    return found.select("sample_id", *query.keys, *query.outputs)


def test_one_pass_equals_a_run_for_each_sample(spark, tables, tmp_path):
    for query in EVERYDAY_QUESTIONS[:2]:
        got = one_pass(spark, tables, query, RunSettings(samples=70, seed=7)).where("sample_id in (0, 63, 64, 69)").collect()
        want = each_sample(spark, tables, query, tmp_path / query.name, RunSettings(samples=70, seed=7)).where("sample_id in (0, 63, 64, 69)").collect()
        assert len(got) >= 4
        assert same_rows(got, want)


def test_one_pass_scans_each_named_table_once(spark, tables, capsys):
    one_pass(spark, tables, EVERYDAY_QUESTIONS[0], RunSettings()).explain()
    text = capsys.readouterr().out
    assert sum("FileScan" in line and "c_mktsegment" in line for line in text.splitlines()) == 1
    assert sum("FileScan" in line and "o_totalprice" in line for line in text.splitlines()) == 1


def test_plain_queries_equal_the_lifted_one(spark, tables, tmp_path):
    want = lifted(spark, tables, PRIVATE_QUERIES["q04"], SMALL).select("sample_id", "o_orderpriority", "order_count").collect()
    assert one_pass(spark, tables, LATE_IN_SAMPLE) is None
    assert same_rows(each_sample(spark, tables, LATE_IN_SAMPLE, tmp_path).collect(), want)
    assert same_rows(one_pass(spark, tables, LATE_PURCHASES).collect(), want)


def test_subqueries_see_only_the_sample(spark, tables, tmp_path):
    got = {r["sample_id"]: r["n"] for r in each_sample(spark, tables, ABOVE_AVERAGE, tmp_path).collect()}
    members = membership(tables.shoppers, "c_custkey", SMALL.samples, SMALL.seed)
    rows = tables.purchases.join(members, F.col("o_custkey") == F.col("c_custkey")).select("sample_id", "o_totalprice").toPandas()
    for sample, prices in rows.groupby("sample_id")["o_totalprice"]:
        assert got[sample] == (prices.astype(float) > prices.astype(float).mean()).sum()
    assert {r["sample_id"]: r["n"] for r in one_pass(spark, tables, EVERYDAY_QUESTIONS[1]).collect()} == got


def test_no_exact_answer_about_purchases_comes_out(spark, tables, tmp_path):
    """A plain count is taken over half of the purchases, by either unit, and whole tables exist only by permission."""
    n = tables.purchases.count()
    for unit in (LATE_PURCHASES.unit, PURCHASE):
        query = PlainQuery("all", "SELECT count(*) n FROM purchases", (), ("n",), unit=unit)
        counts = [r["n"] for r in one_pass(spark, tables, query, RunSettings(samples=20)).collect()]
        assert len(set(counts)) > 10 and all(0.3 * n < c < 0.7 * n for c in counts)
    with pytest.raises(Exception, match="whole_purchases"):
        answer(spark, tables, PlainQuery("whole", "SELECT count(*) n FROM whole_purchases", (), ("n",)), str(tmp_path), settings=SMALL).collect()


def test_query_without_shoppers_is_exact_and_leaves_the_session_alone(spark, tables, tmp_path):
    query = PlainQuery("size", "SELECT p_size, count(*) n FROM goods GROUP BY p_size", ("p_size",), ("n",))
    spark.sql("SELECT 1 mine").createOrReplaceTempView("purchases")
    rows = answer(spark, tables, query, str(tmp_path), settings=SMALL).collect()
    want = {str(r["p_size"]): r["count"] for r in tables.goods.groupBy("p_size").count().collect()}
    assert {r["group"]: r["release"] for r in rows} == want
    assert {r["mode"] for r in rows} == {"exact"}
    assert spark.table("purchases").columns == ["mine"]
    tables.register_views()


def test_repeated_group_fails(spark, tables, tmp_path):
    query = PlainQuery("twice", "SELECT c_mktsegment, count(*) n FROM shoppers GROUP BY c_mktsegment, c_nationkey", ("c_mktsegment",), ("n",))
    with pytest.raises(Exception, match="more than one value"):
        answer(spark, tables, query, str(tmp_path), settings=SMALL).collect()


def test_result_keeps_its_shape(spark, tables, tmp_path):
    rows = answer_table(spark, tables, LATE_PURCHASES, str(tmp_path)).collect()
    assert len(rows) >= 5 and all(r["order_count"] is None or r["order_count"] > 0 for r in rows)
