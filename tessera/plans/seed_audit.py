"""Proof that a persisted membership is what its recorded seed draws."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sampling import PURCHASE, SHOPPER, UNITS, membership_masks
from tessera.plans.runner import REPEATABLE, persist_membership, seed_record
from tessera.sources.results import read_parquet
from tessera.sources.tables import Tables

#: Memberships to audit: name, unit and whether half of the samples complement the others.
MEMBERSHIPS = (("sample_membership", SHOPPER, False), ("sample_membership_orders", PURCHASE, False),
               ("sample_complementary", SHOPPER, True))


def audit(spark: SparkSession, tables: Tables, name: str, path: str) -> DataFrame:
    """One row on the membership at ``path``, drawn anew from its record and the unit's keys alone.

    ``mismatches`` counts the (unit, sample) pairs that only one of the two has.
    """
    record = read_parquet(spark, seed_record(path)).first()
    unit = UNITS[record["unit"]]
    drawn = membership_masks(tables[unit.table], unit.key, record["samples"], record["seed"], record["draw"] == "complementary")
    kept = read_parquet(spark, path).select(F.col(unit.key), F.col("members").alias("persisted"))
    both = drawn.join(kept, unit.key, "full")

    def bits(words: Column) -> Column:
        return F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w))

    none = F.array_repeat(F.lit(0).cast("bigint"), F.greatest(F.size("members"), F.size("persisted")))
    differing = F.zip_with(F.coalesce("members", none), F.coalesce("persisted", none), lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0))))
    return both.agg(
        F.count("members").alias("units"), F.coalesce(F.sum(bits(F.col("persisted"))), F.lit(0)).alias("members"),
        F.coalesce(F.sum(bits(differing)), F.lit(0)).alias("mismatches"),
    ).select(F.lit(name).alias("membership"), F.lit(record["unit"]).alias("unit"), F.lit(record["draw"]).alias("draw"),
             F.lit(record["seed"]).alias("seed"), F.lit(record["samples"]).cast("int").alias("samples"), "units", "members", "mismatches")


def audit_all(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """One row for each kind of membership, drawn first where it isn't persisted yet."""
    rows = None
    for name, unit, complementary in MEMBERSHIPS:
        path = persist_membership(spark, tables, unit, replace(REPEATABLE, complementary=complementary), root)
        row = audit(spark, tables, name, path)
        rows = row if rows is None else rows.unionByName(row)
    return rows
