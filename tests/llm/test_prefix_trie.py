import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import prefix_trie as trie


def plain_nodes(convs):
    """Every node by listing all beginnings: {(turns): (conv_id, depth, parent, convs, children, leaves, saved, ends)}."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    spared = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    rows = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(m) if convs[c] == p)
        rows.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below),
                     sum(spared[q] for q in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found_nodes(spark, convs):
    """Nodes of conversations that are given as one row for each turn, in any order."""
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    given = trie.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    silent = spark.createDataFrame([(c,) for c, turns in convs.items() if not turns], "conv_id long").withColumn("turns", F.lit(None).cast(given.schema["turns"].dataType))
    return sorted((tuple(r) for r in trie.prefix_nodes(given.unionByName(silent)).collect()), key=repr)


@pytest.fixture(scope="module")
def convs():
    """Turns made up for the test: many branches after common turns, repeated and silent conversations."""
    draw = random.Random(3)
    words = ["yes", "no", "é", "", "a longer turn"]
    made = {c: tuple((draw.choice("ab"), draw.choice(words)) for _ in range(draw.randrange(7))) for c in draw.sample(range(5000), 150)}
    start = (("a", "yes"), ("b", "no"))
    made |= {6000 + i: start + (("a", f"turn {i}"), ("b", "no")) for i in range(70)}
    made |= {7000 + i: start for i in range(30)} | {8000 + i: () for i in range(3)}
    return made


def test_nodes_equal_plain_listing(spark, convs):
    assert found_nodes(spark, convs) == plain_nodes(convs)


@pytest.mark.parametrize("turns", [3, 40])
def test_ranges_add_up(spark, convs, monkeypatch, turns):
    monkeypatch.setattr(trie, "TURNS_PER_RANGE", turns)
    assert found_nodes(spark, convs) == plain_nodes(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "a", "x"), (1, 0, "a", "x"), (2, 3, "", ""), (None, 0, "a", "x")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted((tuple(r) for r in trie.prefix_nodes(trie.conversations(given)).collect()), key=repr)
    assert found == plain_nodes({1: (("", ""), ("a", "x"), ("a", "x")), 2: (("", ""),)})
    assert trie.prefix_nodes(trie.conversations(given.where("false"))).count() == 0


def test_layouts_and_compressed_paths():
    root, draw = trie.Node(0, 0, b""), random.Random(2)
    keys = sorted({draw.randbytes(draw.choice([2, 4, 6])) for _ in range(3000)} | {b"\0\0", b"\0\0\0\0"}, key=lambda k: draw.random())
    for at, key in enumerate(keys):
        trie.insert(root, key, at)
    found, stack = {}, [root]
    while stack:
        node = stack.pop()
        if node.value is not None:
            found[node.key[:node.end]] = node.value
        kids = list(node.children)
        assert node is root or node.value is not None or len(kids) > 1
        stack += kids
    assert found == {k: i for i, k in enumerate(keys)}
    assert len(root.children.slots) == 256
