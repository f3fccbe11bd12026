"""Exact decision-support queries over the retail star schema.

Each query is a SQL file beside this module, named for what it computes. The
text is plain ANSI-style SQL that Spark runs over temporary views of the
tables; it avoids engine-specific forms so that a second SQL engine can run
the same file as an independent check. Sums are taken exactly in decimal and
reported as double; averages are exact decimal sums over counts.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import ranked
from tessera.sources.tables import Tables

# Query number -> SQL file (without .sql) holding its text.
EXACT_QUERIES: dict[int, str] = {
    1: "pricing_summary",
    2: "minimum_cost_supplier",
    3: "shipping_priority",
    4: "order_priority_checking",
    5: "local_supplier_volume",
    6: "forecast_revenue_change",
    7: "volume_shipping",
    8: "national_market_share",
    9: "product_type_profit",
    10: "returned_item_reporting",
    11: "important_stock",
    12: "shipping_modes",
    13: "customer_distribution",
    14: "promotion_effect",
    15: "top_supplier",
    16: "parts_supplier_relationship",
    17: "small_quantity_order_revenue",
    18: "large_volume_customer",
    19: "discounted_revenue",
    20: "potential_part_promotion",
    21: "suppliers_who_kept_orders_waiting",
    22: "global_sales_opportunity",
}


def sql_text(name: str) -> str:
    """Text of one SQL file of this package (name without extension)."""
    return resources.files("tessera.plans").joinpath("exact_sql", f"{name}.sql").read_text()


TOP_K_MARK = "-- top-k"
#: Queries that rank a result which grows with the tables, and the order of the ranks. A window would take all
#: rows through one task, so the lines marked ``-- rank`` in their files are left out and the ranks added after.
RANKED = {20: ["s_name", "s_address"]}
RANK_MARK = "-- rank"


def without(text: str, mark: str) -> str:
    """SQL without the lines that end with a mark."""
    return "\n".join(line for line in text.splitlines() if not line.rstrip().endswith(mark))


def exact_query(spark: SparkSession, tables: Tables, number: int, top_k: bool = True) -> DataFrame:
    """Result of exact query ``number`` (1 to 22) over ``tables``.

    With ``top_k`` False the row limit of a top-k query (the line marked
    ``-- top-k`` in its file) is left out, giving every ranked row.
    """
    tables.register_views()
    text = sql_text(EXACT_QUERIES[number])
    if not top_k:
        text = without(text, TOP_K_MARK)
    if number not in RANKED:
        return spark.sql(text)
    found = ranked(spark.sql(without(text, RANK_MARK)), RANKED[number])
    return found.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def exact_result(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    return exact_query(spark, Tables(spark, data_dir), number)
