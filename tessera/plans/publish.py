"""One run that publishes the answers to all business questions.

Each question is published exactly, privately or not at all. What decides is what the
question reads and returns: a question that names no table with shoppers' data is
answered exactly, one whose rows each name a shopper or a purchase is refused, and all
others are answered by their private form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.release import DEFAULT_MI, reassemble, release_cells
from tessera.plans.batch import ingest_typed_tables
from tessera.plans.exact import EXACT_QUERIES, exact_query, sql_text
from tessera.plans.plain_sql import PlainQuery, named_unit_tables, private_session
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import RunSettings, materialized_stats
from tessera.sources.results import read_parquet, write_parquet
from tessera.sources.tables import Tables

#: Columns that name a shopper or a purchase.
NAMES_A_UNIT = {"c_custkey", "o_custkey", "o_orderkey", "l_orderkey"}


def mode_of(tables: Tables, number: int) -> str:
    """'exact', 'refused' or 'private'."""
    query = PlainQuery(f"Q{number}", sql_text(EXACT_QUERIES[number]), (), ())
    own = private_session(tables.spark, tables, query)
    if NAMES_A_UNIT & set(own.spark.sql(query.sql).columns):
        return "refused"
    return "private" if named_unit_tables(own, query) else "exact"


def publish_answers(spark: SparkSession, data_dir: str, out_dir: str, settings: RunSettings | None = None, mi: float = DEFAULT_MI) -> DataFrame:
    """Clean the tables, answer the 22 questions and write the answers to ``out_dir/published/<question>``.

    All private answers share one membership, drawn from a fresh secret seed unless
    ``settings`` has one. It is written below ``out_dir/audit`` with the seed and
    the sample values, apart from what is published. An earlier answer is replaced whole.
    Returns query, mode, rows, cells and refused_cells of each question.
    """
    settings = settings or RunSettings()
    ingest_typed_tables(spark, data_dir, f"{out_dir}/tables")
    tables = Tables(spark, f"{out_dir}/tables/clean", suffix="")
    report = []
    for number in EXACT_QUERIES:
        name, mode, n_cells, n_refused = f"Q{number}", mode_of(tables, number), None, None
        path = f"{out_dir}/published/{name}"
        if mode == "exact":
            write_parquet(exact_query(spark, tables, number), path)
        elif mode == "private":
            query = PRIVATE_QUERIES[f"q{number:02d}"]
            keys, outputs, texts = list(query.keys), list(query.outputs), list(query.text_outputs)
            _, stats = materialized_stats(spark, tables, query, f"{out_dir}/audit", settings)
            counts = stats.agg(F.count("*"), F.count_if("refused")).first()
            n_cells, n_refused = counts
            released = release_cells(stats, keys, query.name, settings.seed, mi)
            answer = reassemble(released, keys, outputs, texts)
            write_parquet(answer.orderBy(*keys) if keys else answer, path)
        rows = 0 if mode == "refused" else read_parquet(spark, path).count()
        report.append((name, mode, rows, n_cells, n_refused))
    return spark.createDataFrame(report, "query string, mode string, rows bigint, cells bigint, refused_cells bigint")
