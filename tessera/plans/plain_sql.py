"""Ordinary SQL answered privately, though it never mentions samples.

Wherever the query names ``shoppers``, ``purchases`` or ``purchase_lines``, it sees
only what belongs to the members of a sample. So no part of an answer can escape
the sampling. A query that names none of the three tells nothing about shoppers
and is answered exactly.

Every row of these tables carries a mask with one bit for each sample. The query
becomes a lateral join with the samples, whose three tables are cut by the masks, so
that one job with one scan of each table it names answers it for all samples. Subqueries may stand
in FROM or WITH. One that stands in an expression, such as ``x > (SELECT avg(x) ...)``,
and names a sampled table can't be joined that way; such a query runs once for
each sample. ``WITH mean AS (SELECT avg(x) m ...) SELECT ... JOIN mean ON x > m`` avoids that.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rng import holds, key_text, member_words
from tessera.operators.cells import cell_stats, to_cells
from tessera.operators.release import DEFAULT_MI, reassemble, release_cells
from tessera.operators.sampling import PURCHASE, SHOPPER, UnitKind
from tessera.plans.runner import RunSettings, persist_membership
from tessera.session import own_session
from tessera.sources.results import read_parquet, write_parquet
from tessera.sources.tables import Tables

#: For each unit, the tables that hold what belongs to it, with the column that names the unit.
UNIT_TABLES = {SHOPPER: {"shoppers": "c_custkey", "purchases": "o_custkey", "purchase_lines": "__owner"},
               PURCHASE: {"purchases": "o_orderkey", "purchase_lines": "l_orderkey"}}
#: Before the name of such a table, it means the whole table. Only names that the caller allows exist.
WHOLE = "whole_"
#: Samples whose queries run as one Spark job.
SAMPLES_AT_ONCE = 16


@dataclass(frozen=True)
class PlainQuery:
    """A user's aggregate query with its group columns and its output columns.

    ``whole`` names sampled tables that the query may also read whole, as ``whole_purchases``.
    What it learns there isn't protected, so it should only test whether something exists.
    """

    name: str
    sql: str
    keys: tuple[str, ...]
    outputs: tuple[str, ...]
    text_outputs: tuple[str, ...] = ()
    unit: UnitKind = SHOPPER
    whole: tuple[str, ...] = ()


EVERYDAY_QUESTIONS = (
    PlainQuery("A", """
        SELECT c_mktsegment, count(*) n, avg(o_totalprice) price
        FROM shoppers JOIN purchases ON c_custkey = o_custkey GROUP BY c_mktsegment""", ("c_mktsegment",), ("n", "price")),
    PlainQuery("B", """
        WITH usual AS (SELECT avg(o_totalprice) price FROM purchases)
        SELECT count(*) n FROM purchases JOIN usual ON o_totalprice > usual.price""", (), ("n",)),
    PlainQuery("C", "SELECT p_brand, sum(ps_availqty) n FROM offers JOIN goods ON ps_partkey = p_partkey GROUP BY p_brand",
               ("p_brand",), ("n",)),
)


def private_session(spark: SparkSession, tables: Tables, query: PlainQuery) -> Tables:
    """The tables in a session of their own, with views that no other query sees."""
    own = Tables(own_session(spark), tables.root, tables.suffix)
    own.register_views()
    for name in query.whole:
        own[name].createOrReplaceTempView(f"{WHOLE}{name}")
    return own


def named_unit_tables(tables: Tables, query: PlainQuery) -> list[str]:
    """Which of the unit's tables a query names: those without which Spark can't resolve it."""
    spark, named = tables.spark, []
    for name in UNIT_TABLES[query.unit]:
        spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(name):
            raise ValueError(f"the catalog has a table {name} of its own, so private and other data can't be told apart")
        try:
            spark.sql(query.sql)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            named.append(name)
        tables[name].createOrReplaceTempView(name)
    return named


def owned_rows(tables: Tables, name: str, unit: UnitKind) -> DataFrame:
    """Rows of a table whose unit is known; a purchase stored twice has its lines once."""
    if name == unit.table:
        return tables[name].where(F.col(unit.key).isNotNull())
    if unit is PURCHASE:
        return tables[name].join(tables.purchases.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi").select(tables[name].columns)
    known = tables.shoppers.select(F.col("c_custkey").alias("o_custkey"))
    purchases = tables.purchases.join(known, "o_custkey", "left_semi").select(tables.purchases.columns)
    if name == "purchases":
        return purchases
    owners = purchases.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("__owner")).dropDuplicates(["l_orderkey"])
    return tables.purchase_lines.join(owners, "l_orderkey").select(*tables.purchase_lines.columns, "__owner")


def masked_views(tables: Tables, query: PlainQuery, named: list[str], settings: RunSettings) -> dict[str, str]:
    """Views of the named tables whose rows carry the mask of their samples, by table."""
    views = {}
    for name in named:
        masked = owned_rows(tables, name, query.unit).withColumn("__members", member_words(F.col(UNIT_TABLES[query.unit][name]), settings.seed, settings.samples))
        views[name] = f"masked_{name}"
        masked.createOrReplaceTempView(views[name])
    return views


def in_one_pass(tables: Tables, query: PlainQuery, named: list[str], settings: RunSettings) -> DataFrame | None:
    """The query's result over every sample, with ``sample_id``, from one job; None if Spark can't join it with the samples."""
    spark = tables.spark
    spark.range(settings.samples).select(F.col("id").cast("int").alias("sample_id")).createOrReplaceTempView("every_sample")
    cut = ", ".join(f"{name} AS (SELECT {', '.join(tables[name].columns)} FROM {view} WHERE {holds('__members', 'every_sample.sample_id')})"
                    for name, view in masked_views(tables, query, named, settings).items())
    sql = f"SELECT every_sample.sample_id, answer.* FROM every_sample, LATERAL (WITH {cut} SELECT * FROM ({query.sql})) answer"
    try:
        plan = spark.sql(f"EXPLAIN {sql}").first()[0]
    except AnalysisException:
        return None
    # what is left of a reference to the sample inside a nested subquery has no value when the query runs
    return None if "outer(" in plan or plan.startswith("Error") else spark.sql(sql)


def sample_by_sample(tables: Tables, query: PlainQuery, named: list[str], folder: str, settings: RunSettings) -> DataFrame:
    """The same from one run for each sample over the masked rows, which are written to ``folder``."""
    spark, masked, parts = tables.spark, {}, []
    for name, view in masked_views(tables, query, named, settings).items():
        write_parquet(spark.table(view), f"{folder}/masked/{name}")
        masked[name] = read_parquet(spark, f"{folder}/masked/{name}")
    for first in range(0, settings.samples, SAMPLES_AT_ONCE):
        answers = []
        for sample in range(first, min(first + SAMPLES_AT_ONCE, settings.samples)):
            for name, rows in masked.items():
                rows.where(holds("__members", str(sample))).select(tables[name].columns).createOrReplaceTempView(name)
            answers.append(spark.sql(query.sql).withColumn("sample_id", F.lit(sample)))
        parts.append(f"{folder}/answers/from={first}")
        write_parquet(reduce(DataFrame.unionByName, answers), parts[-1])
    return spark.read.parquet(*parts)


def answered_cells(spark: SparkSession, tables: Tables, query: PlainQuery, root: str, settings: RunSettings) -> tuple[str, DataFrame]:
    """How a query is answered ('private' or 'exact') and its written cells, before noise.

    A query that returns a group twice stops with an error.
    """
    if settings.complementary or settings.rescale:
        raise ValueError("plain SQL is answered over independent samples, without rescaling")
    keys, outputs, texts = list(query.keys), list(query.outputs), list(query.text_outputs)
    folder, own = f"{root}/plain_sql/{uuid4().hex}", private_session(spark, tables, query)
    if named := named_unit_tables(own, query):
        persist_membership(spark, tables, query.unit, settings, root)
        mode, samples = "private", settings.samples
        answers = in_one_pass(own, query, named, settings)
        if answers is None:
            answers = sample_by_sample(own, query, named, folder, settings)
    else:  # one sample that holds everything has no variance, and so no noise
        mode, samples, answers = "exact", 1, own.spark.sql(query.sql).withColumn("sample_id", F.lit(0))
    write_parquet(cell_stats(to_cells(answers, keys, outputs, texts), keys, samples, texts), f"{folder}/cells")
    return mode, read_parquet(spark, f"{folder}/cells")


def answer(spark: SparkSession, tables: Tables, query: PlainQuery, root: str, mi: float = DEFAULT_MI,
           settings: RunSettings | None = None) -> DataFrame:
    """Released cells of one query with numeric outputs: query, group, column, mode and release (null if refused)."""
    settings = settings or RunSettings()
    mode, cells = answered_cells(spark, tables, query, root, settings)
    released = release_cells(cells, list(query.keys), f"plain-{query.name}", settings.seed, mi)
    return released.select(F.lit(query.name).alias("query"), key_text(list(query.keys)).alias("group"), F.col("cell").alias("column"),
                           F.lit(mode).alias("mode"), F.col("release_num").alias("release"))


def answer_table(spark: SparkSession, tables: Tables, query: PlainQuery, root: str, mi: float = DEFAULT_MI,
                 settings: RunSettings | None = None) -> DataFrame:
    """Released result of one query in its own shape."""
    settings = settings or RunSettings()
    _, cells = answered_cells(spark, tables, query, root, settings)
    released = release_cells(cells, list(query.keys), f"plain-{query.name}", settings.seed, mi)
    return reassemble(released, list(query.keys), list(query.outputs), list(query.text_outputs))


def answers(spark: SparkSession, tables: Tables, queries: tuple[PlainQuery, ...], root: str, mi: float = DEFAULT_MI,
            settings: RunSettings | None = None) -> DataFrame:
    """Released cells of several queries."""
    settings = settings or RunSettings()
    return reduce(DataFrame.unionByName, [answer(spark, tables, q, root, mi, settings) for q in queries])


#: Late purchases by priority in one quarter; whether a purchase has a late line is asked of the whole table.
LATE_PURCHASES = PlainQuery("late_purchases_per_priority", """
    SELECT o_orderpriority, count(*) order_count FROM purchases
    WHERE o_orderdate >= DATE '1999-07-01' AND o_orderdate < DATE '1999-10-01'
      AND EXISTS (SELECT 1 FROM whole_purchase_lines WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
    GROUP BY o_orderpriority""", ("o_orderpriority",), ("order_count",), whole=("purchase_lines",))
