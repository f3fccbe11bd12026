import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["", None, "one", "a b c a b c", "x y\nx y\n\nx y", "é ü ß z", "a a a a", "#*$%&|<> A|B",
         "the cat sat on the mat the cat sat", "\x1c \x85 \n \t\v\f\r", "w " * 5000, " ".join(map(str, range(3000))) + " 1 2 3 4"]


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(lines), sum("A" <= c <= "Z" for c in text))


def test_measures_equal_plain_count(spark):
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, n_words int")
    found = rows.select("doc_id", rules.text_measures(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in found} == {i: plain_measures(t) for i, t in enumerate(TEXTS * 2)}


@pytest.mark.parametrize("k,n,p", [(0, 10, 0.3), (3, 10, 0.3), (9, 10, 0.3), (10, 10, 0.3), (2, 400, 0.01), (30, 400, 0.01), (0, 5, 0.999)])
def test_binomial_equals_sum(k, n, p):
    plain = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
    assert rules.binomial_at_most(k, n, p) == pytest.approx(plain, rel=1e-10)


def test_cutoff_needs_proof():
    risk = rules.Risk(limit=0.01, error=0.01)
    cutoffs = (3.0, 2.0, 1.0)
    assert rules.choose_cutoff(cutoffs, [0, 0, 0], [5, 50, 50], 100, risk) is None
    assert rules.choose_cutoff(cutoffs, [0, 0, 0], [5, 50, 50], 1000, risk) == 2.0
    assert rules.choose_cutoff(cutoffs, [0, 100, 0], [5, 5000, 9000], 1000, risk) == 3.0
    assert rules.choose_cutoff(cutoffs, [0, 0, 0], [0, 0, 0], 0, risk) is None


def test_rules_reject_bad_and_keep_good(spark):
    """Texts made up for the test: plain ones, and ones full of symbols."""
    good = [(i, " ".join(f"word{(i * 7 + j * j) % 9973}" for j in range(60)), 1) for i in range(900)]
    bad = [(1000 + i, " ".join(f"w{i}x{j}***" for j in range(60)), 0) for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (5, None), (5, 1)], "doc_id long, quality int"))
    measured = docs.select("doc_id", rules.text_measures(F.col("text")).alias("measures"))
    verdicts = lambda chosen: {r.doc_id: r.kept for r in measured.select("doc_id", rules.passes(F.col("measures"), chosen).alias("kept")).collect()}
    chosen = rules.calibrate(measured, labels)
    assert (0, "symbols_per_word") in chosen
    assert verdicts(chosen) == {i: i < 1000 for i, *_ in good + bad}
    assert rules.calibrate(measured, labels.limit(0)) == {}
    assert all(verdicts({}).values())
