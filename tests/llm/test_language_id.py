import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id

ALPHABETS = {"aa": "abcde ", "bb": "cdefg ", "é": "éèab "}


def made_text(draw, lang, size):
    """Text made up for the test: random letters of one alphabet."""
    return "".join(draw.choices(ALPHABETS[lang], k=size))


def plain_length(raw, training):
    """Bits of a text with all contexts of up to three bytes, escaping one byte at a time."""
    seen = defaultdict(Counter)
    for text in training:
        whole = language_id.BEFORE + text
        for i in range(3, len(whole)):
            for order in range(4):
                seen[order, whole[i - order:i]][whole[i]] += 1
    bits, whole = 0.0, language_id.BEFORE + raw
    for i in range(3, len(whole)):
        for order in (3, 2, 1, 0, -1):
            if order < 0:
                bits += 8
                break
            counts = seen.get((order, whole[i - order:i]))
            if counts:
                total = counts.total() + len(counts)
                if counts[whole[i]]:
                    bits += math.log2(total / counts[whole[i]])
                    break
                bits += math.log2(total / len(counts))
    return bits


def test_code_lengths_equal_plain_escapes(spark):
    draw = random.Random(1)
    training = [(lang, made_text(draw, lang, 200)) for lang in ALPHABETS for _ in range(3)]
    counts = language_id.count_grams(spark.createDataFrame(training, "lang string, text string"))
    trees = language_id.build_trees(counts.toArrow())
    raws = [made_text(draw, lang, 60).encode() for lang in ALPHABETS] + [b"", b"\x00zz", b"a"]
    lengths = trees.lengths(raws)
    for raw, row in zip(raws, lengths, strict=True):
        for lang, bits in zip(trees.langs, row, strict=True):
            assert bits == pytest.approx(plain_length(raw, [t.encode() for x, t in training if x == lang]), abs=1e-3)


def test_predicts_held_out_texts_and_odd_ones(spark):
    draw = random.Random(2)
    rows = [(lang, made_text(draw, lang, 300), 1) for lang in ALPHABETS for _ in range(20)]
    rows += [(None, "abc", 1), ("aa", None, 1), ("aa", "", 1)]
    trees = language_id.train(spark.createDataFrame(rows, "lang string, text string, n int"))
    texts = [(lang, made_text(draw, lang, 80)) for lang in ALPHABETS for _ in range(30)]
    texts += [("aa", "abcde abcde " * 200_000), ("und", None), ("und", ""), ("und", " 12 ?!\n"), ("und", "12 ❤")]
    frame = spark.createDataFrame(texts, "lang_pred string, text string")
    found = frame.select("lang_pred", language_id.predicted_language(F.col("text"), trees).alias("found")).collect()
    assert all(r.lang_pred == r.found.lang_pred for r in found)
    assert all((r.found.score == 0) == (r.lang_pred == "und") and 0 <= r.found.score <= 1 for r in found)


def test_nothing_learnt(spark):
    rows = spark.createDataFrame([("x",), (None,)], "text string")
    trees = language_id.train(rows.withColumn("lang", F.lit(None).cast("string")))
    assert [tuple(r.p) for r in rows.select(language_id.predicted_language(F.col("text"), trees).alias("p")).collect()] == [("und", 0.0)] * 2
    assert language_id.build_trees(pa.table({"lang": pa.array([], pa.string()), "gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})).langs == []
