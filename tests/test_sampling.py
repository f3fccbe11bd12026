import math
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.rng import masked_samples
from tessera.operators.cells import lone_unit_stats
from tessera.operators.sampling import PURCHASE, SHOPPER, Sampler, membership, membership_bits, membership_masks, selected_units
from tessera.plans.lifting import lifted_sums


def test_membership_laws(tables):
    rows = membership(tables.shoppers, "c_custkey", 128, 42)
    n = tables.shoppers.select("c_custkey").distinct().count()
    assert rows.count() == rows.distinct().count()
    per_sample = {r["sample_id"]: r["n"] for r in rows.groupBy("sample_id").agg(F.count("*").alias("n")).collect()}
    assert sorted(per_sample) == list(range(128))
    assert all(abs(v - n / 2) <= 3 * math.sqrt(n) for v in per_sample.values())
    per_unit = rows.groupBy("c_custkey").agg(F.count("*").alias("k"))
    assert per_unit.count() == n
    assert per_unit.agg(F.min("k"), F.max("k")).first() >= (16, 0)
    assert per_unit.where((F.col("k") < 16) | (F.col("k") > 112)).count() == 0


def test_membership_is_reproducible_and_seeded(spark):
    units = spark.range(2000).withColumnRenamed("id", "u")
    a = membership(units, "u", 64, 7).collect()
    b = membership(units, "u", 64, 7).collect()
    c = membership(units, "u", 64, 8).collect()
    assert sorted(a) == sorted(b)
    overlap = len(set(map(tuple, a)) & set(map(tuple, c)))
    # independent draws share about half of the pairs
    assert abs(overlap / len(a) - 0.5) < 0.05


def test_copies_share_membership(spark):
    # a unit listed three times, plus a null key that belongs to no sample
    units = spark.createDataFrame([(5,), (5,), (5,), (9,), (None,)], "u bigint")
    rows = membership(units, "u", 32, 1)
    assert rows.where(F.col("u").isNull()).count() == 0
    assert rows.count() == rows.distinct().count()


def test_complementary_samples(tables):
    rows = membership(tables.shoppers, "c_custkey", 128, 42, complementary=True)
    per_unit = rows.groupBy("c_custkey").agg(F.count("*").alias("k"))
    assert per_unit.where(F.col("k") != 64).count() == 0
    low = rows.where(F.col("sample_id") < 64)
    high = rows.where(F.col("sample_id") >= 64).withColumn("sample_id", F.col("sample_id") - 64)
    assert low.join(high, ["c_custkey", "sample_id"]).count() == 0
    assert low.unionByName(high).count() == 64 * tables.shoppers.count()


def test_complementary_needs_even_samples(tables):
    with pytest.raises(ValueError):
        membership(tables.shoppers, "c_custkey", 7, 42, complementary=True)


def test_audit_bits_match_membership(spark):
    units = spark.createDataFrame([(k,) for k in (40, 3, 17, 3, 8)], "k bigint")
    rows = {(r["k"], r["sample_id"]) for r in membership(units, "k", 16, 5).collect()}
    keys = [3, 8, 17, 40]
    bits = {r["sample_id"]: r["bits"] for r in membership_bits(units, "k", 16, 5).collect()}
    assert sorted(bits) == list(range(16))
    for s, arr in bits.items():
        assert arr == [1 if (k, s) in rows else 0 for k in keys]


def test_selected_units_match_membership(spark):
    units = spark.range(300).withColumnRenamed("id", "o_orderkey")
    rows = membership(units, "o_orderkey", 8, 3).collect()
    sel = {r["sample_id"]: (r["units"], r["members"]) for r in selected_units(units, "o_orderkey", 8, 3).collect()}
    for s in range(8):
        expect = sorted(r["o_orderkey"] for r in rows if r["sample_id"] == s)
        assert sel[s] == (expect, len(expect))


def test_restrict_drops_units_missing_from_unit_table(spark):
    units = spark.createDataFrame([(1,), (2,)], "c_custkey bigint")
    facts = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "o_custkey bigint, v double")
    sampler = Sampler(spark, SHOPPER, units, samples=64, seed=11)
    got = sampler.restrict(facts, "o_custkey")
    assert got.where(F.col("o_custkey") == 3).count() == 0
    expect = membership(units, "c_custkey", 64, 11).count()
    assert got.count() == expect


def test_purchase_unit_kind():
    assert PURCHASE.key == "o_orderkey" and PURCHASE.table == "purchases"


@pytest.mark.parametrize("samples, complementary", [(128, False), (70, False), (128, True), (70, True), (6, True)])
def test_masks_hold_the_drawn_samples(spark, samples, complementary):
    units = spark.range(50).withColumnRenamed("id", "u")
    masks = membership_masks(units, "u", samples, "secret", complementary)
    assert masks.count() == 50
    want = membership(units, "u", samples, "secret", complementary).collect()
    assert sorted(masked_samples(masks, "members", samples, complementary).collect()) == sorted(want)


def test_samples_of_a_lone_unit_come_from_one_hash(spark):
    results = spark.range(5).select("id", F.col("id").alias("k"), F.lit(2.0).alias("v"))
    plan = lone_unit_stats(results, "id", ["k"], ["v"], 42, 128)._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" in plan
    assert not re.search(r"lambdafunction.*sha2", plan)


@pytest.mark.parametrize("samples, complementary", [(128, False), (70, False), (128, True), (70, True), (6, True)])
def test_sums_by_mask_bytes_are_the_sums_of_repeated_rows(spark, samples, complementary):
    units = spark.range(300).withColumnRenamed("id", "c_custkey")
    sampler = Sampler(spark, SHOPPER, units, "secret", samples, complementary)
    rows = spark.range(310).selectExpr("nullif(id, 7) AS u", "nullif(id % 3, 2) AS g", "CAST(id / 7 AS DECIMAL(15,2)) AS v",
                                       "IF(id % 3 = 0, NULL, id) AS n")
    want = sampler.restrict(rows, "u").groupBy("sample_id", "g").agg(F.sum("v"), F.sum("n")).collect()
    assert sorted(map(repr, sampler.sums(rows, "u", ["g"], ["v", "n"]).collect())) == sorted(repr(r).replace("sum(v)", "v").replace("sum(n)", "n") for r in want)


def test_units_are_summed_before_they_are_repeated_for_samples(spark):
    """Else a group of many shoppers would add up each of them in half of all samples."""
    units = spark.range(9).withColumnRenamed("id", "c_custkey")
    rows = units.withColumn("g", F.col("c_custkey") % 2)
    found = lifted_sums(Sampler(spark, SHOPPER, units, 42), rows, "c_custkey", ["g"], {"n": F.lit(1).cast("bigint")}, units_checked=True)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Generate .*Aggregate .*Generate ", plan, re.DOTALL)
