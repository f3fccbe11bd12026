from pathlib import Path

from pyspark.sql import functions as F

from tessera.operators.sampling import SHOPPER
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import RunSettings, persist_membership, run_private, seed_record
from tessera.plans.seed_audit import audit, audit_all


def test_recorded_seeds_reproduce_memberships(spark, tables, tmp_path):
    rows = {r["membership"]: r for r in audit_all(spark, tables, str(tmp_path)).collect()}
    assert len(rows) == 3
    assert all(r["mismatches"] == 0 and r["samples"] == 128 for r in rows.values())
    assert rows["sample_complementary"]["members"] == 64 * rows["sample_complementary"]["units"]
    assert rows["sample_membership_orders"]["units"] == tables.purchases.select("o_orderkey").distinct().count()


def test_altered_pair_and_altered_seed_are_found(spark, tables, tmp_path):
    path = persist_membership(spark, tables, SHOPPER, RunSettings(samples=4), str(tmp_path))
    kept, record = spark.read.parquet(path), spark.read.parquet(seed_record(path))
    assert kept.count() == tables.shoppers.select("c_custkey").distinct().count()
    altered, other = f"{path}-altered", f"{path}-other"
    first = F.col("c_custkey") == kept.agg(F.min("c_custkey")).first()[0]
    flipped = F.transform("members", lambda w: w.bitwiseXOR(F.lit(1 << 62)))  # sample 1
    kept.withColumn("members", F.when(first, flipped).otherwise(F.col("members"))).write.parquet(altered)
    record.write.parquet(seed_record(altered))
    assert audit(spark, tables, "one pair altered", altered).first()["mismatches"] == 1
    kept.where(~first).write.parquet(other)
    record.withColumn("seed", F.lit("another")).write.parquet(seed_record(other))
    assert audit(spark, tables, "another seed", other).first()["mismatches"] > 0


def test_runs_without_a_seed_differ_and_keep_theirs_secret(spark, tables, tmp_path):
    query = PRIVATE_QUERIES["q04"]
    runs = [run_private(spark, tables, query, str(tmp_path)) for _ in range(2)]
    results = [run.result_frame(spark).collect() for run in runs]
    assert results[0] != results[1]
    for run in runs:
        seed = spark.read.parquet(seed_record(run.membership)).first()["seed"]
        assert len(seed) == 32
        assert not [path for path in tmp_path.rglob("*") if seed in str(path)]
        outputs = [path for folder in (run.folder, run.stats) for path in Path(folder).rglob("*") if path.is_file()]
        assert outputs and not any(seed.encode() in path.read_bytes() for path in outputs)
