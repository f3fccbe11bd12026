import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash_dedup as simhash
from tessera.llm.components import _stars, connected_components

TEXTS = [None, "", " \n", "One", "one", "a b", "A b c", "ä Ä b c d", "x " * 40_000, "a b c d e f g h", "a b c d e f g i", "tie tie tie tie"]


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, bits):
    """Smallest id that links reach, by comparing all pairs."""
    parent = {i: i for i, _ in rows}
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i, a in rows:
        for j, b in rows:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= bits:
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: find(i) for i in parent}


def test_fingerprint_equals_plain_vote():
    for text in TEXTS:
        assert simhash.fingerprint((text or "").encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("bits, crowded", [(0, 64), (1, 64), (2, 64), (1, 2), (2, 2)])
def test_groups_equal_all_pairs(spark, bits, crowded, monkeypatch):
    """Fingerprints made up for the test: chains, a star, copies and lone ones."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(bits)
    values = [draw.getrandbits(64) for _ in range(30)] + [0, 0, 1 << 63]
    for _ in range(150):
        values.append(draw.choice(values) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    ids = draw.sample(range(1000), len(values))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in zip(ids, values, strict=True)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows + rows[:5], "doc_id long, fingerprint long"), bits)
    found = [(r.doc_id, r.component_id) for r in found.collect()]
    assert len(found) == len(rows) + 5
    assert dict(found) == plain_groups(rows, bits)


def test_odd_documents(spark):
    docs = [(i, t, 1) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(docs + [docs[5], (None, "one", 2)], "doc_id long, text string, component_id int")
    found = simhash.simhash_groups(frame).collect()
    prints = [(i, plain_fingerprint(t)) for i, t, _ in docs]
    expected = plain_groups(prints, 2)
    assert len(found) == len(docs) + 2
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    kept = simhash.one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(expected.values()))
    assert kept.where("doc_id is null").count() == 1
    assert simhash.one_of_each_group(frame.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    """Texts made up for the test; id 2 has a copy of the text of id 1 and one of its own."""
    rows = [(1, "one two three four"), (2, "one two three four"), (2, "five six seven eight"), (3, "nine ten eleven"), (3, "red green blue"), (4, "red green blue")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3], rows[4]]


def test_more_bits_are_refused(spark):
    with pytest.raises(ValueError, match="2 bits"):
        simhash.near_duplicate_groups(spark.range(1).select(F.col("id").alias("doc_id"), F.col("id").alias("fingerprint")), 3)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 1) for i in range(1, 60)}
    assert len(found) == 61 + 59


@pytest.mark.parametrize("crowded", [64, 1])
def test_chain_of_single_bits_is_one_group(spark, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chain = [0b1, 0b11, 0b111, 0b110, 0b110 | 1 << 62, -1]
    rows = spark.createDataFrame(list(enumerate(chain)), "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows, 1).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5}


def test_values_asked_for_are_not_broadcast(spark, capsys):
    """A small file of fingerprints makes 33 times as many values on average, so its size says nothing."""
    node = F.struct(F.col("id").alias("doc_id"), F.xxhash64("id").alias("fingerprint"))
    simhash.near_links(spark.range(100).select(node.alias("node")), 2).explain()
    assert "SortMergeJoin [place" in capsys.readouterr().out


def test_kept_documents_are_not_broadcast(spark, capsys):
    simhash.one_of_each_group(spark.range(100).selectExpr("id doc_id", "string(id) text")).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("large", [True, False])
def test_links_of_components_are_not_broadcast(spark, large, capsys):
    _stars(spark.range(100).selectExpr("id a", "id + 1 b"), large).explain()
    assert "Broadcast" not in capsys.readouterr().out
