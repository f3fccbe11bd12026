"""Random half-size subsets of a privacy unit, and the lifting of relations.

A *sample* is a random subset of the units (shoppers or purchases) holding
each unit with probability 1/2. Instead of running a query once per sample,
every relation that depends on the unit carries a ``sample_id`` column: a row
of unit u is repeated once per sample that holds u. Grouping by ``sample_id``
then yields the results of all samples in one job.

Membership is a pure function of (seed, unit key), see
:func:`tessera.functions.rng.member_samples`, so it never has to be
shipped: a row's samples are computed where the row is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rng import explode_members, masked_sums, member_samples, member_words

DEFAULT_SAMPLES = 128


@dataclass(frozen=True)
class UnitKind:
    """A privacy unit: the table that holds it and its key column."""

    name: str
    table: str
    key: str


SHOPPER = UnitKind("shopper", "shoppers", "c_custkey")
PURCHASE = UnitKind("purchase", "purchases", "o_orderkey")
UNITS = {u.name: u for u in (SHOPPER, PURCHASE)}


@dataclass
class Sampler:
    """Restricts relations to the samples of one unit kind.

    ``units`` is the unit table (only its key column is read). With
    ``membership`` given (rows ``(key, sample_id)``), that explicit membership
    is joined instead of the keyed draw: used to replay a persisted membership
    or to check a lifted query against a plain one.
    """

    spark: SparkSession
    unit: UnitKind
    units: DataFrame
    seed: int | str
    samples: int = DEFAULT_SAMPLES
    complementary: bool = False
    membership: DataFrame | None = field(default=None, repr=False)

    def unit_keys(self) -> DataFrame:
        return self.units.select(F.col(self.unit.key).alias("__unit")).where(F.col("__unit").isNotNull())

    def restrict(self, df: DataFrame, unit_col: str, units_checked: bool = False) -> DataFrame:
        """Rows of ``df`` whose unit is a member, once per sample, with ``sample_id``.

        Rows whose unit is not in the unit table belong to no sample: a semi
        join on the unit keys drops them (it only ships keys; sample ids are
        computed after it). ``units_checked`` says that every row of ``df``
        already came from a join with the unit table, so the semi join is
        skipped.
        """
        if self.membership is not None:
            members = self.membership.select(F.col(self.unit.key).alias("__unit"),
                                             F.col("sample_id").cast("int"))
            return (df.join(members, F.col(unit_col) == F.col("__unit"), "inner").drop("__unit"))
        return explode_members(self._known(df, unit_col, units_checked), unit_col, self.seed, self.samples, self.complementary)

    def _known(self, df: DataFrame, unit_col: str, units_checked: bool) -> DataFrame:
        if units_checked:
            return df.where(F.col(unit_col).isNotNull())
        return df.join(self.unit_keys(), F.col(unit_col) == F.col("__unit"), "left_semi")

    def sums(self, df: DataFrame, unit_col: str, keys: list[str], sums: list[str], units_checked: bool = False,
             many_groups: bool = False) -> DataFrame:
        """Sums per sample and ``keys`` over the rows that :meth:`restrict` gives.

        Without ``many_groups`` rows of the same group are summed before they are repeated,
        which pays where a group has many more units than there are samples.
        """
        if many_groups or self.membership is not None:
            return self.restrict(df, unit_col, units_checked).groupBy("sample_id", *keys).agg(*[F.sum(c).alias(c) for c in sums])
        masked = self._known(df, unit_col, units_checked).withColumn(
            "__members", member_words(F.col(unit_col), self.seed, self.samples, self.complementary))
        return masked_sums(masked, "__members", self.samples, keys, sums, self.complementary)

    def purchase_unit_column(self) -> str:
        """Column of a purchases row that names its unit."""
        return "o_custkey" if self.unit is SHOPPER else "o_orderkey"

    def spine(self) -> DataFrame:
        """One row per sample id: the frame that scalar aggregates right-join."""
        return self.spark.range(self.samples).select(F.col("id").cast("int").alias("sample_id"))


def membership_masks(units: DataFrame, key: str, samples: int, seed: int | str, complementary: bool = False) -> DataFrame:
    """Rows ``(key, members)``, one for each unit, with the mask of its samples."""
    keys = units.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.withColumn("members", member_words(F.col(key), seed, samples, complementary))


def membership(units: DataFrame, key: str, samples: int, seed: int | str, complementary: bool = False) -> DataFrame:
    """Rows ``(key, sample_id)``, one per sample that holds the unit.

    Units are the distinct non-null keys of ``units``; copies of a unit share
    one membership because it depends on the key only.
    """
    keys = units.select(key).where(F.col(key).isNotNull()).distinct()
    return explode_members(keys, key, seed, samples, complementary)


def membership_bits(units: DataFrame, key: str, samples: int, seed: int | str) -> DataFrame:
    """Dense audit form: per sample, one 0/1 element per distinct key in ascending key order.

    The array of one sample has one element per unit, so this form is meant
    for audits of moderate unit counts; the sparse :func:`membership` rows
    scale without bound. Elements are ``(key, bit)`` structs sorted by key,
    so no global numbering of the keys is needed.
    """
    keys = units.select(key).where(F.col(key).isNotNull()).distinct()
    bits = member_samples(keys, key, seed, samples)
    grouped = bits.groupBy("sample_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col(key), F.col("bit").cast("tinyint").alias("bit"))))
        .alias("__bits"))
    return grouped.select(F.col("sample_id").cast("int"),
                          F.col("__bits").getField("bit").alias("bits"))


def selected_units(units: DataFrame, key: str, samples: int, seed: int | str) -> DataFrame:
    """Audit form: per sample, the ascending array of member keys and its length."""
    rows = membership(units, key, samples, seed)
    return (rows.groupBy("sample_id")
            .agg(F.sort_array(F.collect_list(key)).alias("units"))
            .select("sample_id", "units", F.size("units").cast("bigint").alias("members")))
