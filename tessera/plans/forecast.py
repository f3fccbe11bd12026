"""How likely each private cell is to be refused, told from the data before any sample is drawn.

A cell is refused if some sample holds none of the units that support it. Each unit
is its own sample here: the queries' own bodies then give each unit's
contribution to every cell, and a unit supports a cell if that isn't null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rng import key_text
from tessera.operators.sampling import DEFAULT_SAMPLES, Sampler
from tessera.plans.private import PRIVATE_QUERIES, PrivateQuery
from tessera.sources.tables import Tables

#: Queries whose cells hang on single units; in the others, ranks and averages over the sample decide too.
FORECAST = ("q01", "q03", "q04", "q05", "q06", "q07", "q08", "q09", "q12", "q13", "q14", "q17", "q19", "q21", "q04_orders", "q12_orders", "q14_orders")


class EachUnit(Sampler):
    """Samples that hold one unit each; their ``sample_id`` is the unit's key."""

    def restrict(self, df: DataFrame, unit_col: str, units_checked: bool = False) -> DataFrame:
        kept = df.where(F.col(unit_col).isNotNull())
        if not units_checked:
            kept = kept.join(self.unit_keys(), F.col(unit_col) == F.col("__unit"), "left_semi")
        return kept.withColumn("sample_id", F.col(unit_col))

    def sums(self, df: DataFrame, unit_col: str, keys: list[str], sums: list[str], units_checked: bool = False,
             many_groups: bool = False) -> DataFrame:
        """Each unit is in one sample only, so there is nothing to add up before."""
        return super().sums(df, unit_col, keys, sums, units_checked, many_groups=True)

    def spine(self) -> DataFrame:
        return self.unit_keys().select(F.col("__unit").alias("sample_id")).distinct()


def refusal_risk(units: Column, samples: int = DEFAULT_SAMPLES) -> Column:
    """Chance that at least one of ``samples`` random halves holds none of the units: 1 - (1 - 2^-units)^samples."""
    missed = F.pow(F.lit(2.0), -units)
    return F.when(units < 1, 1.0).otherwise(F.round(-F.expm1(F.lit(float(samples)) * F.log1p(-missed)), 6))


def supporting_units(spark: SparkSession, tables: Tables, query: PrivateQuery) -> DataFrame:
    """query, group, column and the number of units that support the cell."""
    own = query.build(tables, EachUnit(spark, query.unit, tables[query.unit.table], seed=""))
    for key, kind in query.key_types.items():
        own = own.withColumn(key, F.col(key).cast(kind))
    counts = own.groupBy(*query.keys).agg(*[F.count(c).alias(c) for c in query.outputs])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("units")) for c in query.outputs]))
    return counts.select(F.lit(f"priv_{query.name}").alias("query"), key_text(list(query.keys)).alias("group"), cells.alias("cell")).select("query", "group", "cell.*")


def refusal_forecast(spark: SparkSession, tables: Tables, names: tuple[str, ...] = FORECAST) -> DataFrame:
    """Supporting units and risk of refusal of every cell: one row for each (query, group, column)."""
    cells = reduce(DataFrame.unionByName, [supporting_units(spark, tables, PRIVATE_QUERIES[name]) for name in names])
    return cells.withColumn("refusal_risk", refusal_risk(F.col("units")))
