"""Lifted private queries over the retail star schema.

Each builder returns one row per (sample_id, group) with the query's output
columns, for all samples at once. Which relations are sampled is part of the
meaning of a query: only rows that depend on the privacy unit are
restricted; dimension tables, and subqueries that the query defines over the
whole table (existence tests, the per-good average of the small-quantity
query), are read unsampled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.sampling import PURCHASE, SHOPPER, Sampler, UnitKind
from tessera.plans.lifting import as_double, lifted_sums, ratio
from tessera.sources.tables import Tables


@dataclass(frozen=True)
class PrivateQuery:
    """A private query: its group keys, released columns and lifted body.

    ``sums`` are the outputs that are sums or counts (sample size is about
    half the table, so these are doubled when rescaled or evaluated);
    ``text_outputs`` are released by a uniform draw instead of noise.
    """

    name: str
    unit: UnitKind
    keys: tuple[str, ...]
    outputs: tuple[str, ...]
    build: Callable[[Tables, Sampler], DataFrame]
    sums: tuple[str, ...] = ()
    text_outputs: tuple[str, ...] = ()
    key_types: dict[str, str] = field(default_factory=dict)
    description: str = ""
    #: Result over each unit alone (its key column, keys and outputs), for queries whose groups belong to one unit each.
    by_unit: Callable[[Tables], DataFrame] | None = None


def _in_year(column: str, year: int) -> Column:
    """Date range of a year, which reaches the scan as a pushed filter."""
    return (F.col(column) >= F.lit(dt.date(year, 1, 1))) & (F.col(column) < F.lit(dt.date(year + 1, 1, 1)))


def _d(text: str) -> Column:
    return F.lit(dt.date.fromisoformat(text))


def _volume() -> Column:
    """Discounted price; null when the discount is null."""
    return F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))


def _owners(t: Tables) -> DataFrame:
    """One (o_orderkey, o_custkey) row per purchase key: copies of a purchase name one owner.

    Used where the query itself reads lines without purchases, so a purchase
    stored twice must not count its lines twice. Grouping by the key leaves
    the rows partitioned by it, ready for the join with the lines.
    """
    return t.purchases.select("o_orderkey", "o_custkey").dropDuplicates(["o_orderkey"])


def _lines_of_shoppers(t: Tables, lines: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Lines joined to their purchase rows (copies of a purchase repeat the line)."""
    p = purchases if purchases is not None else t.purchases
    return lines.join(p, F.col("l_orderkey") == F.col("o_orderkey"), "inner")


# Q1 pricing summary -----------------------------------------------------------

Q1_SHIPDATE_MAX = "2001-09-02"
Q1_OUTPUTS = ("sum_qty", "sum_base_price", "sum_disc_price", "sum_charge",
              "avg_qty", "avg_price", "avg_disc", "count_order")


def pricing_summary(t: Tables, sampler: Sampler) -> DataFrame:
    lines = t.purchase_lines.where(F.col("l_shipdate") <= _d(Q1_SHIPDATE_MAX))
    rows = _lines_of_shoppers(t, lines, _owners(t))
    disc = _volume()
    partials = {
        "s_qty": F.col("l_quantity"),
        "s_price": F.col("l_extendedprice"),
        "s_disc_price": disc,
        "s_charge": disc * (F.lit(1) + F.col("l_tax")),
        "s_disc": F.col("l_discount"),
        "n_qty": F.when(F.col("l_quantity").isNotNull(), 1).otherwise(0).cast("bigint"),
        "n_price": F.when(F.col("l_extendedprice").isNotNull(), 1).otherwise(0).cast("bigint"),
        "n_disc": F.when(F.col("l_discount").isNotNull(), 1).otherwise(0).cast("bigint"),
        "n_rows": F.lit(1).cast("bigint"),
    }
    keys = ["l_returnflag", "l_linestatus"]
    s = lifted_sums(sampler, rows, "o_custkey", keys, partials)
    return s.select(
        "sample_id", *keys,
        as_double("s_qty").alias("sum_qty"), as_double("s_price").alias("sum_base_price"),
        as_double("s_disc_price").alias("sum_disc_price"), as_double("s_charge").alias("sum_charge"),
        ratio("s_qty", "n_qty").alias("avg_qty"), ratio("s_price", "n_price").alias("avg_price"),
        ratio("s_disc", "n_disc").alias("avg_disc"), as_double("n_rows").alias("count_order"),
    )


# Q3 shipping priority ----------------------------------------------------------

Q3_SEGMENT = "BUILDING"
Q3_DATE = "1999-03-15"


def revenue_by_shopper(t: Tables) -> DataFrame:
    shoppers = t.shoppers.where(F.col("c_mktsegment") == Q3_SEGMENT).select("c_custkey")
    purchases = (t.purchases.where(F.col("o_orderdate") < _d(Q3_DATE))
                 .select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"))
    lines = t.purchase_lines.where(F.col("l_shipdate") > _d(Q3_DATE))
    rows = (_lines_of_shoppers(t, lines, purchases)
            .join(shoppers, F.col("o_custkey") == F.col("c_custkey"), "inner"))
    return rows.groupBy("c_custkey", "l_orderkey", "o_orderdate", "o_shippriority").agg(F.sum(_volume()).alias("revenue"))


def shipping_priority(t: Tables, sampler: Sampler) -> DataFrame:
    members = sampler.restrict(revenue_by_shopper(t), "c_custkey", units_checked=True)
    return members.groupBy("sample_id", "l_orderkey", "o_orderdate", "o_shippriority").agg(as_double(F.sum("revenue")).alias("revenue"))


# Q4 order priority ---------------------------------------------------------------

Q4_FROM, Q4_TO = "1999-07-01", "1999-10-01"


def _q4_rows(t: Tables) -> DataFrame:
    late = t.purchase_lines.where(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    return (t.purchases
            .where((F.col("o_orderdate") >= _d(Q4_FROM)) & (F.col("o_orderdate") < _d(Q4_TO)))
            .join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi"))


def order_priority(t: Tables, sampler: Sampler) -> DataFrame:
    s = lifted_sums(sampler, _q4_rows(t), sampler.purchase_unit_column(), ["o_orderpriority"],
                    {"n": F.lit(1).cast("bigint")}, counts=["n"], units_checked=sampler.unit is PURCHASE)
    return s.select("sample_id", "o_orderpriority", as_double("n").alias("order_count"))


# Q5 local supplier volume ------------------------------------------------------

Q5_ZONE = "EASTWOLD"
Q5_YEAR = 1998


def local_supplier_volume(t: Tables, sampler: Sampler) -> DataFrame:
    nations = (t.countries.join(t.zones.where(F.col("r_name") == Q5_ZONE),
                                F.col("n_regionkey") == F.col("r_regionkey"))
               .select("n_nationkey", "n_name"))
    purchases = (t.purchases.where(_in_year("o_orderdate", Q5_YEAR)).select("o_orderkey", "o_custkey"))
    rows = (_lines_of_shoppers(t, t.purchase_lines, purchases)
            .join(t.shoppers.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
            .join(t.makers.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
            .where(F.col("c_nationkey") == F.col("s_nationkey"))
            .join(F.broadcast(nations), F.col("s_nationkey") == F.col("n_nationkey")))
    s = lifted_sums(sampler, rows, "c_custkey", ["n_name"], {"rev": _volume()}, units_checked=True)
    return s.select("sample_id", "n_name", as_double("rev").alias("revenue"))


# Q6 forecast revenue change ------------------------------------------------------

Q6_YEAR = 1998


def forecast_revenue(t: Tables, sampler: Sampler) -> DataFrame:
    lines = t.purchase_lines.where(
        (_in_year("l_shipdate", Q6_YEAR))
        & F.col("l_discount").between(F.lit(0.05).cast("decimal(15,2)"), F.lit(0.07).cast("decimal(15,2)"))
        & (F.col("l_quantity") < 24))
    rows = _lines_of_shoppers(t, lines, _owners(t))
    s = lifted_sums(sampler, rows, "o_custkey", [],
                    {"rev": F.col("l_extendedprice") * F.col("l_discount")})
    return s.select("sample_id", as_double("rev").alias("revenue"))


# Q7 volume shipping -------------------------------------------------------------

Q7_NATIONS = ("KELDAR", "LUMARIS")
Q7_FROM, Q7_TO = "1997-01-01", "1998-12-31"


def volume_shipping(t: Tables, sampler: Sampler) -> DataFrame:
    a, b = Q7_NATIONS
    n1 = t.countries.select(F.col("n_nationkey").alias("n1_key"), F.col("n_name").alias("supp_nation"))
    n2 = t.countries.select(F.col("n_nationkey").alias("n2_key"), F.col("n_name").alias("cust_nation"))
    lines = t.purchase_lines.where(F.col("l_shipdate").between(_d(Q7_FROM), _d(Q7_TO)))
    rows = (_lines_of_shoppers(t, lines, t.purchases.select("o_orderkey", "o_custkey"))
            .join(t.makers.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
            .join(t.shoppers.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
            .join(F.broadcast(n1), F.col("s_nationkey") == F.col("n1_key"))
            .join(F.broadcast(n2), F.col("c_nationkey") == F.col("n2_key"))
            .where(((F.col("supp_nation") == a) & (F.col("cust_nation") == b))
                   | ((F.col("supp_nation") == b) & (F.col("cust_nation") == a)))
            .withColumn("l_year", F.year("l_shipdate").cast("int")))
    keys = ["supp_nation", "cust_nation", "l_year"]
    s = lifted_sums(sampler, rows, "c_custkey", keys, {"rev": _volume()}, units_checked=True)
    return s.select("sample_id", *keys, as_double("rev").alias("revenue"))


# Q8 national market share ----------------------------------------------------------

Q8_TYPE = "PETITE MATTE IRON"
Q8_ZONE = "SUNDERLAND"
Q8_NATION = "ISTRELLA"
Q8_FROM, Q8_TO = "1997-01-01", "1998-12-31"


def market_share(t: Tables, sampler: Sampler) -> DataFrame:
    cust_nations = (t.countries.join(t.zones.where(F.col("r_name") == Q8_ZONE),
                                     F.col("n_regionkey") == F.col("r_regionkey"))
                    .select(F.col("n_nationkey").alias("cn_key")))
    supp_nations = t.countries.select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation"))
    goods = t.goods.where(F.col("p_type") == Q8_TYPE).select("p_partkey")
    purchases = (t.purchases.where(F.col("o_orderdate").between(_d(Q8_FROM), _d(Q8_TO)))
                 .select("o_orderkey", "o_custkey", "o_orderdate"))
    rows = (t.purchase_lines.join(F.broadcast(goods), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
            .join(purchases, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(t.shoppers.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
            .join(F.broadcast(cust_nations), F.col("c_nationkey") == F.col("cn_key"), "left_semi")
            .join(t.makers.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
            .join(F.broadcast(supp_nations), F.col("s_nationkey") == F.col("sn_key"))
            .withColumn("o_year", F.year("o_orderdate").cast("int")))
    vol = _volume()
    s = lifted_sums(sampler, rows, "c_custkey", ["o_year"], units_checked=True, partials={
        "num": F.when(F.col("supp_nation") == Q8_NATION, vol).otherwise(F.lit(0)),
        "den": vol,
    })
    share = F.coalesce(as_double("num"), F.lit(0.0)) / F.nullif(as_double("den"), F.lit(0.0))
    return s.select("sample_id", "o_year", share.alias("mkt_share"))


# Q9 product type profit -----------------------------------------------------------

Q9_COLOUR = "coral"


def product_profit(t: Tables, sampler: Sampler) -> DataFrame:
    goods = t.goods.where(F.col("p_name").contains(Q9_COLOUR)).select("p_partkey")
    offers = t.offers.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    nations = t.countries.select("n_nationkey", F.col("n_name").alias("nation"))
    rows = (t.purchase_lines.join(F.broadcast(goods), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
            .join(offers, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")))
            .join(t.makers.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"))
            .join(F.broadcast(nations), F.col("s_nationkey") == F.col("n_nationkey"))
            .join(t.purchases.select("o_orderkey", "o_custkey", "o_orderdate"),
                  F.col("l_orderkey") == F.col("o_orderkey"))
            .withColumn("o_year", F.year("o_orderdate").cast("int")))
    amount = _volume() - F.col("ps_supplycost") * F.col("l_quantity")
    s = lifted_sums(sampler, rows, "o_custkey", ["nation", "o_year"], {"profit": amount}, many_groups=True)
    return s.select("sample_id", "nation", "o_year", as_double("profit").alias("sum_profit"))


# Q12 shipping modes ----------------------------------------------------------------

Q12_MODES = ("MAIL", "SHIP")
Q12_YEAR = 1998
Q12_HIGH = ("1-CRITICAL", "2-HIGH")


def _q12_rows(t: Tables) -> DataFrame:
    lines = t.purchase_lines.where(
        F.col("l_shipmode").isin(*Q12_MODES)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & (_in_year("l_receiptdate", Q12_YEAR)))
    return _lines_of_shoppers(t, lines, t.purchases.select("o_orderkey", "o_custkey", "o_orderpriority"))


def _q12_partials() -> dict[str, Column]:
    high = F.coalesce(F.col("o_orderpriority").isin(*Q12_HIGH), F.lit(False))
    return {"high": F.when(high, 1).otherwise(0).cast("bigint"),
            "low": F.when(high, 0).otherwise(1).cast("bigint")}


def shipping_modes(t: Tables, sampler: Sampler) -> DataFrame:
    s = lifted_sums(sampler, _q12_rows(t), sampler.purchase_unit_column(), ["l_shipmode"],
                    _q12_partials(), counts=["high", "low"], units_checked=sampler.unit is PURCHASE)
    return s.select("sample_id", "l_shipmode", as_double("high").alias("high_line_count"),
                    as_double("low").alias("low_line_count"))


# Q13 customer distribution ------------------------------------------------------------

Q13_PATTERN = "%express%returns%"


def purchase_counts(t: Tables) -> DataFrame:
    """Per shopper, the number of purchase rows whose comment avoids the pattern."""
    counted = (t.purchases.where(~F.col("o_comment").like(Q13_PATTERN))
               .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n")))
    return (t.shoppers.select("c_custkey")
            .join(counted, F.col("c_custkey") == F.col("o_custkey"), "left")
            .select("c_custkey", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("c_count")))


def customer_distribution(t: Tables, sampler: Sampler) -> DataFrame:
    fanned = sampler.restrict(purchase_counts(t), "c_custkey", units_checked=True)
    return (fanned.groupBy("sample_id", "c_count")
            .agg(F.count(F.lit(1)).cast("double").alias("custdist")))


# Q14 promotion effect ----------------------------------------------------------------

Q14_FROM, Q14_TO = "1998-09-01", "1998-10-01"


def _q14_rows(t: Tables) -> DataFrame:
    lines = t.purchase_lines.where((F.col("l_shipdate") >= _d(Q14_FROM)) & (F.col("l_shipdate") < _d(Q14_TO)))
    return lines.join(t.goods.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))


def _q14_partials() -> dict[str, Column]:
    vol = _volume()
    return {"num": F.when(F.col("p_type").startswith("PROMO"), vol).otherwise(F.lit(0)),
            "den": vol}


def _q14_share() -> Column:
    return (F.lit(100.0) * F.coalesce(as_double("num"), F.lit(0.0))
            / F.nullif(as_double("den"), F.lit(0.0))).alias("promo_revenue")


def promotion_effect(t: Tables, sampler: Sampler) -> DataFrame:
    rows = _lines_of_shoppers(t, _q14_rows(t), _owners(t))
    s = lifted_sums(sampler, rows, "o_custkey", [], _q14_partials())
    return s.select("sample_id", _q14_share())


def promotion_effect_by_purchase(t: Tables, sampler: Sampler) -> DataFrame:
    s = lifted_sums(sampler, _q14_rows(t), "l_orderkey", [], _q14_partials())
    return s.select("sample_id", _q14_share())


# Q15 top supplier -------------------------------------------------------------------

Q15_FROM, Q15_TO = "1998-01-01", "1998-04-01"


def top_supplier(t: Tables, sampler: Sampler) -> DataFrame:
    lines = t.purchase_lines.where((F.col("l_shipdate") >= _d(Q15_FROM)) & (F.col("l_shipdate") < _d(Q15_TO)))
    if sampler.unit is PURCHASE:
        rows, unit_col = lines, "l_orderkey"
    else:
        rows, unit_col = _lines_of_shoppers(t, lines, _owners(t)), "o_custkey"
    rev = lifted_sums(sampler, rows, unit_col, ["l_suppkey"], {"total_revenue": _volume()}, many_groups=True)
    best = (rev.groupBy("sample_id").agg(F.max("total_revenue").alias("__max"))
            .withColumnRenamed("sample_id", "__sample"))
    # Null-safe join conditions keep the optimizer from pushing inferred
    # not-null filters into this branch only, so both uses of the lifted
    # revenue stay identical and its shuffle is computed once and reused.
    makers = t.makers.select("s_suppkey", "s_name", "s_address", "s_phone").where(F.col("s_suppkey").isNotNull())
    top = (rev.join(F.broadcast(best), F.col("sample_id").eqNullSafe(F.col("__sample")))
           .where(F.col("total_revenue") == F.col("__max"))
           .join(makers, F.col("l_suppkey").eqNullSafe(F.col("s_suppkey"))))
    ranked = top.withColumn(
        "rank", (F.row_number().over(Window.partitionBy("sample_id").orderBy("s_suppkey")) - 1).cast("int"))
    return ranked.select("sample_id", "rank", as_double("s_suppkey").alias("s_suppkey"), "s_name", "s_address",
                         "s_phone", as_double("total_revenue").alias("total_revenue"))


# Q17 small-quantity-order revenue -------------------------------------------------------

Q17_BRAND = "Brand#23"
Q17_CONTAINER = "MED BOX"


def small_quantity_lines(t: Tables) -> DataFrame:
    """Lines of the chosen goods below a fifth of their good's average quantity (all lines)."""
    goods = t.goods.where((F.col("p_brand") == Q17_BRAND) & (F.col("p_container") == Q17_CONTAINER)).select("p_partkey")
    lines = t.purchase_lines.join(F.broadcast(goods), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
    per_good = lines.groupBy(F.col("l_partkey").alias("g_partkey")).agg(
        F.sum("l_quantity").alias("g_sum"), F.count("l_quantity").alias("g_cnt"))
    # quantity < 0.2 * sum / count, compared exactly: 5 * quantity * count < sum
    return (lines.join(per_good, F.col("l_partkey") == F.col("g_partkey"))
            .where(F.col("l_quantity") * F.col("g_cnt") * F.lit(5) < F.col("g_sum")))


def small_quantity_revenue(t: Tables, sampler: Sampler) -> DataFrame:
    rows = _lines_of_shoppers(t, small_quantity_lines(t), _owners(t))
    s = lifted_sums(sampler, rows, "o_custkey", [], {"price": F.col("l_extendedprice")})
    return s.select("sample_id", (as_double("price") / F.lit(7.0)).alias("avg_yearly"))


# Q19 discounted revenue ------------------------------------------------------------------

Q19_MODES = ("AIR", "COURIER")
Q19_INSTRUCT = "HAND TO RECIPIENT"
# (brand, containers, quantity range, size range) of the three classes
Q19_CLASSES = (
    ("Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), (1, 11), (1, 5)),
    ("Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), (10, 20), (1, 10)),
    ("Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), (20, 30), (1, 15)),
)


def discounted_revenue_rows(t: Tables) -> DataFrame:
    lines = t.purchase_lines.where(F.col("l_shipmode").isin(*Q19_MODES)
                                   & (F.col("l_shipinstruct") == Q19_INSTRUCT))
    joined = lines.join(t.goods.select("p_partkey", "p_brand", "p_container", "p_size"),
                        F.col("l_partkey") == F.col("p_partkey"))
    cond = None
    for brand, containers, (q_lo, q_hi), (s_lo, s_hi) in Q19_CLASSES:
        c = ((F.col("p_brand") == brand) & F.col("p_container").isin(*containers)
             & F.col("l_quantity").between(q_lo, q_hi) & F.col("p_size").between(s_lo, s_hi))
        cond = c if cond is None else (cond | c)
    return joined.where(cond)


def discounted_revenue(t: Tables, sampler: Sampler) -> DataFrame:
    rows = _lines_of_shoppers(t, discounted_revenue_rows(t), _owners(t))
    s = lifted_sums(sampler, rows, "o_custkey", [], {"rev": _volume()})
    return s.select("sample_id", as_double("rev").alias("revenue"))


# Q20 potential part promotion ------------------------------------------------------------

Q20_NATION = "CASSOVA"
Q20_PREFIX = "coral"
Q20_YEAR = 1998


def _q20_makers(t: Tables) -> DataFrame:
    nation = t.countries.where(F.col("n_name") == Q20_NATION).select("n_nationkey")
    return (t.makers.join(F.broadcast(nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
            .select("s_suppkey", "s_name", "s_address"))


def part_promotion(t: Tables, sampler: Sampler) -> DataFrame:
    makers = _q20_makers(t)
    goods = t.goods.where(F.col("p_name").startswith(Q20_PREFIX)).select("p_partkey")
    lines = (t.purchase_lines.where(_in_year("l_shipdate", Q20_YEAR))
             .join(F.broadcast(goods), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
             .join(makers.select("s_suppkey"), F.col("l_suppkey") == F.col("s_suppkey"), "left_semi"))
    rows = _lines_of_shoppers(t, lines, _owners(t))
    qty = lifted_sums(sampler, rows, "o_custkey", ["l_partkey", "l_suppkey"], {"qty": F.col("l_quantity")}, many_groups=True)
    offers = t.offers.select("ps_partkey", "ps_suppkey", "ps_availqty")
    surplus = (qty.join(offers, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")))
               .where(F.col("ps_availqty") * F.lit(2) > F.col("qty"))
               .select("sample_id", "ps_suppkey").distinct())
    found = surplus.join(makers, F.col("ps_suppkey") == F.col("s_suppkey"))
    ranked = found.withColumn(
        "rank", (F.row_number().over(Window.partitionBy("sample_id").orderBy("s_name", "s_suppkey")) - 1).cast("int"))
    return ranked.select("sample_id", "rank", "s_name", "s_address")


# Q21 suppliers who kept orders waiting -------------------------------------------------------

Q21_NATION = "PELLORIA"
Q21_STATUS = "F"


def waiting_purchases(t: Tables) -> DataFrame:
    """Multi-maker purchases held up by one maker of the chosen country alone, with that maker's late lines.

    Per purchase key, the smallest and largest maker over all its lines and
    over its late lines decide both existence tests without pairing lines:
    there are several makers when the first two differ, and only one was late
    when the last two are equal. So the lines are read and shuffled once.
    """
    late_maker = F.when(F.col("l_receiptdate") > F.col("l_commitdate"), F.col("l_suppkey"))
    per_purchase = t.purchase_lines.groupBy("l_orderkey").agg(
        F.min("l_suppkey").alias("w_min"), F.max("l_suppkey").alias("w_max"),
        F.min(late_maker).alias("w_late_min"), F.max(late_maker).alias("w_late_max"),
        F.count(late_maker).alias("n_late"))
    nation = t.countries.where(F.col("n_name") == Q21_NATION).select("n_nationkey")
    makers = (t.makers.join(F.broadcast(nation), F.col("s_nationkey") == F.col("n_nationkey"), "left_semi")
              .select("s_suppkey", "s_name"))
    return (per_purchase.where((F.col("w_min") != F.col("w_max")) & (F.col("w_late_min") == F.col("w_late_max")))
            .join(makers, F.col("w_late_min") == F.col("s_suppkey")))


def waiting_suppliers(t: Tables, sampler: Sampler) -> DataFrame:
    purchases = t.purchases.where(F.col("o_orderstatus") == Q21_STATUS).select("o_orderkey", "o_custkey")
    rows = _lines_of_shoppers(t, waiting_purchases(t), purchases)
    s = lifted_sums(sampler, rows, "o_custkey", ["s_name"], {"n": F.col("n_late")}, counts=["n"], many_groups=True)
    return s.select("sample_id", "s_name", as_double("n").alias("numwait"))


# Q22 global sales opportunity -----------------------------------------------------------------

Q22_CODES = ("13", "31", "23", "29", "30", "18", "17")


def _q22_candidates(t: Tables) -> DataFrame:
    code = F.substring("c_phone", 1, 2)
    return (t.shoppers.withColumn("cntrycode", code)
            .where(F.col("cntrycode").isin(*Q22_CODES) & F.col("c_acctbal").isNotNull())
            .select("c_custkey", "cntrycode", "c_acctbal"))


def sales_opportunity(t: Tables, sampler: Sampler) -> DataFrame:
    cand = _q22_candidates(t)
    positive = sampler.restrict(cand.where(F.col("c_acctbal") > 0), "c_custkey", units_checked=True)
    # one row per sample: bounded by the sample count, safe to broadcast
    avg = positive.groupBy("sample_id").agg(F.sum("c_acctbal").alias("__sum"), F.count("c_acctbal").alias("__cnt"))
    # one row per purchasing shopper, so a shopper with many purchases is not a hot key of the anti join
    buyers = t.purchases.select("o_custkey").distinct()
    idle = cand.join(buyers, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
    fanned = sampler.restrict(idle, "c_custkey", units_checked=True).join(F.broadcast(avg), "sample_id")
    above = fanned.where(F.col("c_acctbal") * F.col("__cnt") > F.col("__sum"))
    return (above.groupBy("sample_id", "cntrycode")
            .agg(F.count(F.lit(1)).cast("double").alias("numcust"),
                 as_double(F.sum("c_acctbal")).alias("totacctbal")))


# Registry ------------------------------------------------------------------------------------


def _q4_orders(t: Tables, sampler: Sampler) -> DataFrame:
    return order_priority(t, sampler)


def _q12_orders(t: Tables, sampler: Sampler) -> DataFrame:
    return shipping_modes(t, sampler)


PRIVATE_QUERIES: dict[str, PrivateQuery] = {q.name: q for q in [
    PrivateQuery("q01", SHOPPER, ("l_returnflag", "l_linestatus"), Q1_OUTPUTS, pricing_summary,
                 sums=("sum_qty", "sum_base_price", "sum_disc_price", "sum_charge", "count_order"),
                 description="pricing summary of shipped lines"),
    PrivateQuery("q03", SHOPPER, ("l_orderkey", "o_orderdate", "o_shippriority"), ("revenue",),
                 shipping_priority, sums=("revenue",), description="revenue of unshipped purchases", by_unit=revenue_by_shopper),
    PrivateQuery("q04", SHOPPER, ("o_orderpriority",), ("order_count",), order_priority,
                 sums=("order_count",), description="late purchases per priority"),
    PrivateQuery("q04_orders", PURCHASE, ("o_orderpriority",), ("order_count",), _q4_orders,
                 sums=("order_count",), description="late purchases per priority, purchase unit"),
    PrivateQuery("q05", SHOPPER, ("n_name",), ("revenue",), local_supplier_volume, sums=("revenue",),
                 description="local-maker revenue per country"),
    PrivateQuery("q06", SHOPPER, (), ("revenue",), forecast_revenue, sums=("revenue",),
                 description="revenue of discounted small lines"),
    PrivateQuery("q07", SHOPPER, ("supp_nation", "cust_nation", "l_year"), ("revenue",), volume_shipping,
                 sums=("revenue",), key_types={"l_year": "int"}, description="shipping volume between two countries"),
    PrivateQuery("q08", SHOPPER, ("o_year",), ("mkt_share",), market_share, key_types={"o_year": "int"},
                 description="market share of one country's makers"),
    PrivateQuery("q09", SHOPPER, ("nation", "o_year"), ("sum_profit",), product_profit, sums=("sum_profit",),
                 key_types={"o_year": "int"}, description="profit on goods of one colour"),
    PrivateQuery("q12", SHOPPER, ("l_shipmode",), ("high_line_count", "low_line_count"), shipping_modes,
                 sums=("high_line_count", "low_line_count"), description="late lines per ship mode"),
    PrivateQuery("q12_orders", PURCHASE, ("l_shipmode",), ("high_line_count", "low_line_count"), _q12_orders,
                 sums=("high_line_count", "low_line_count"), description="late lines per ship mode, purchase unit"),
    PrivateQuery("q13", SHOPPER, ("c_count",), ("custdist",), customer_distribution, sums=("custdist",),
                 key_types={"c_count": "bigint"}, description="shoppers per purchase count"),
    PrivateQuery("q14", SHOPPER, (), ("promo_revenue",), promotion_effect,
                 description="promotion share of one month's revenue"),
    PrivateQuery("q14_orders", PURCHASE, (), ("promo_revenue",), promotion_effect_by_purchase,
                 description="promotion share, purchase unit"),
    PrivateQuery("q15", SHOPPER, ("rank",), ("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue"),
                 top_supplier, sums=("total_revenue",), text_outputs=("s_name", "s_address", "s_phone"),
                 key_types={"rank": "int"}, description="top maker of one quarter"),
    PrivateQuery("q15_orders", PURCHASE, ("rank",), ("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue"),
                 top_supplier, sums=("total_revenue",), text_outputs=("s_name", "s_address", "s_phone"),
                 key_types={"rank": "int"}, description="top maker of one quarter, purchase unit"),
    PrivateQuery("q17", SHOPPER, (), ("avg_yearly",), small_quantity_revenue, sums=("avg_yearly",),
                 description="yearly revenue of small-quantity lines"),
    PrivateQuery("q19", SHOPPER, (), ("revenue",), discounted_revenue, sums=("revenue",),
                 description="revenue of three good classes"),
    PrivateQuery("q20", SHOPPER, ("rank",), ("s_name", "s_address"), part_promotion,
                 text_outputs=("s_name", "s_address"), key_types={"rank": "int"},
                 description="makers with surplus stock"),
    PrivateQuery("q21", SHOPPER, ("s_name",), ("numwait",), waiting_suppliers, sums=("numwait",),
                 description="makers that kept purchases waiting"),
    PrivateQuery("q22", SHOPPER, ("cntrycode",), ("numcust", "totacctbal"), sales_opportunity,
                 sums=("numcust", "totacctbal"), description="idle shoppers with high balance"),
]}
