import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from tessera.plans.batch import ingest_typed_tables, without_copies
from tessera.sources.results import is_complete, write_csv, write_json
from tessera.sources.tables import TABLE_NAMES, check_schema


def test_mistyped_or_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "r_regionkey int, r_name string")
    with pytest.raises(ValueError, match="r_regionkey is int.*missing column r_comment"):
        check_schema(df, "zones")


def test_csv_and_json_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", [1.0, None]), (2, None, [])], "k int, s string, v array<double>")
    write_json(df, str(tmp_path / "j"))
    back = spark.read.schema("k int, s string, v array<double>").json(str(tmp_path / "j"))
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.drop("v"), str(tmp_path / "c"))
    assert is_complete(spark, str(tmp_path / "c"))
    csv = spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / "c"))
    assert sorted((r["k"], r["s"]) for r in csv.collect()) == [(1, "a"), (2, None)]


def test_ingest_counts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    report = {r["table"]: r for r in ingest_typed_tables(spark, folder, str(tmp_path / "ingest")).collect()}
    con = duck(folder)
    for name, row in report.items():
        read = con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        distinct = con.execute(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        assert row["rows_read"] == read and row["copies_dropped"] == read - distinct, name
        assert row["rows_written"] == read - row["copies_dropped"] - row["rows_quarantined"]
    orphans = con.execute("""SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_lines) l
                             WHERE NOT EXISTS (SELECT 1 FROM purchases WHERE o_orderkey = l_orderkey)""").fetchone()[0]
    assert report["purchase_lines"]["rows_quarantined"] == orphans
    quarantine = spark.read.parquet(str(tmp_path / "ingest" / "quarantine" / "purchase_lines"))
    assert quarantine.count() == orphans and quarantine.where(F.col("reason").isNull()).count() == 0
    clean = spark.read.parquet(str(tmp_path / "ingest" / "clean" / "purchases"))
    assert clean.count() == clean.distinct().count() == report["purchases"]["rows_written"]


def test_missing_purchases_are_listed_and_lines_without_a_key_quarantined(spark, data_root, tmp_path):
    """Lines altered for the test: some lose their key, and one names a purchase that nobody made."""
    source, out = tmp_path / "in", tmp_path / "out"
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "purchase_lines":
            table = table.where("l_orderkey <= 64").withColumn("l_orderkey", F.expr("case l_linenumber when 1 then null when 2 then -5 else l_orderkey end"))
            lines = table = table.union(table)
        table.write.parquet(f"{source}/{name}.parquet")
    report = {r["table"]: r for r in ingest_typed_tables(spark, str(source), str(out)).collect()}["purchase_lines"]
    arrived = {r[0] for r in spark.read.parquet(f"{source}/purchases.parquet").select("o_orderkey").collect()}
    keys = {r[0] for r in lines.select("l_orderkey").collect()}
    assert {None, -5} <= keys - arrived
    assert {r[0] for r in spark.read.parquet(f"{out}/quarantine/missing_purchases").collect()} == keys - arrived
    orphans = lines.distinct().where(~F.coalesce(F.col("l_orderkey").isin(arrived), F.lit(False))).count()
    assert (report["rows_quarantined"], report["rows_written"]) == (orphans, lines.distinct().count() - orphans)
    assert report["copies_dropped"] == lines.count() - lines.distinct().count()


def test_only_rows_with_a_repeated_hash_move(spark, tmp_path, capsys):
    """The first two rows have one hash, because nulls leave it as it is, but are no copies."""
    rows = [(1, None), (None, 1), (2, 3), (2, 3), (None, None), (None, None), (4, 5)]
    found = without_copies(spark.createDataFrame(rows, "a int, b int"), str(tmp_path / "copies"))
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(rows), key=repr)
    assert spark.read.parquet(str(tmp_path / "copies")).count() == 3
