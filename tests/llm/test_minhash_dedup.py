import random
import re

import numpy as np
import pytest

from tessera.llm import minhash_dedup as minhash


def plain_set(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(docs, percent=85):
    """Smallest id that links reach, by comparing all pairs of whole sets."""
    sets = {i: plain_set(t) for i, t in docs}
    parent = {i: i for i in sets}
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def changed(words, draw, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def found_groups(spark, docs):
    rows = minhash.minhash_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


@pytest.fixture(scope="module")
def copies():
    """Texts made up for the test: families of near copies around the limit, chains of them, and lone texts that share a passage."""
    draw = random.Random(5)
    passage = [f"common{i}" for i in range(40)]
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([30, 120, 300]))]
        texts += [changed(base, draw, draw.randrange(len(base) // 25 + 1)) for _ in range(12)]
        for _ in range(6):
            texts.append(changed(texts[-1], draw, len(base) // 50))
    texts += [passage + [f"w{draw.randrange(3000)}" for _ in range(60)] for _ in range(40)]
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "One", "one", "a b", "A  B", "tie tie tie tie", "tie tie tie"]
    return list(zip(draw.sample(range(10_000), len(texts)), texts, strict=True))


def test_groups_equal_all_pairs(spark, copies):
    assert found_groups(spark, copies) == plain_groups(copies)


def test_groups_equal_all_pairs_when_nodes_branch_and_clusters_are_cut(spark, copies, monkeypatch):
    monkeypatch.setattr(minhash, "SMALL_NODE", 6)
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 5)
    monkeypatch.setattr(minhash, "SHARED_TEXTS", 2)
    assert found_groups(spark, copies) == plain_groups(copies)


def test_odd_tables(spark):
    frame = spark.createDataFrame([(1, "a b c d", 5), (1, "a b c d", 5), (None, "a b c d", 5), (None, "x y z", 5), (None, None, 5)],
                                  "doc_id long, text string, component_id int")
    rows = [tuple(r) for r in minhash.minhash_groups(frame).collect()]
    assert sorted(rows, key=repr) == sorted([(1, 2, 1, True)] * 2 + [(None, 2, 1, False), (None, 1, None, False), (None, 0, None, False)], key=repr)
    assert minhash.minhash_groups(frame.where("false")).count() == 0


def test_very_long_text_and_sketch():
    tokens = minhash.shingle_set(b" ".join(b"w%d" % (i % 70_000) for i in range(200_000)), 3)
    assert len(tokens) == 70_000
    whole = ((tokens[:, None] ^ minhash.MASKS[:3]) * minhash.FACTORS[:3]).min(axis=0)
    assert (minhash.sketch(tokens)[:3] == whole).all()


def test_similar_sets_at_the_limit():
    base = np.arange(100, dtype=np.uint64)
    assert minhash.similar([base, base[:85]], 85) == [(0, 1)]
    assert minhash.similar([base, base[:84]], 85) == []
