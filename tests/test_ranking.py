import random

from tessera.operators.ranking import ranked


def test_ranks_equal_a_plain_sort(spark):
    draw = random.Random(4)
    rows = [(draw.choice("abcde") * 3, draw.randrange(10**6), None if draw.random() < 0.1 else i) for i in range(5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small rows fill several ranges
    try:
        found = ranked(spark.createDataFrame(rows, "a string, b long, other long"), ["a", "b"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r["rank"] for r in found) == list(range(1, 5001))
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["rank"])] == sorted((a, b) for a, b, _ in rows)
    assert {tuple(r)[1:] for r in found} == set(rows)


def test_empty_table(spark):
    assert ranked(spark.createDataFrame([], "a string"), ["a"]).collect() == []
