import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_bpe

PARTS = ["the", " ", "  ", "\n", " \n ", "don't", "'re", "'r", "'", "é", "日本語", "12345", "!?", "\t", " ", "\x1c", "\x85", "word", "ing", "😀", "aaaaaaa", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(path):
    return byte_bpe.worker_bpe(path)


@pytest.fixture(scope="module")
def plain(path):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def made_texts(n):
    """Texts made up for the test from parts where pieces begin and end in unusual ways."""
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(1, 14))) for _ in range(n)]
    return texts + ["".join(chr(draw.randrange(97, 123)) for _ in range(draw.randrange(1, 40))) for _ in range(n)]


def test_equals_plain_library(bpe, plain):
    for text in ["", " ", "x" * 3000, *made_texts(1500)]:
        ids = plain.encode_ordinary(text)
        assert bpe.encode(text) == ids
        assert bpe.encode_array(text).tolist() == ids
        assert bpe.decode(ids) == text.encode()


def test_append_keeps_earlier_prefixes(bpe, plain):
    grown = byte_bpe.PrefixTokens(bpe.vocabulary)
    for end in range(1, 30):
        grown.append(b"internationalisationalistically"[end - 1:end])
        assert grown.ids() == bpe.encode("internationalisationalistically"[:end])


def test_edits_equal_new_encoding(bpe, plain):
    draw = random.Random(8)
    for text in made_texts(400):
        start = draw.randrange(len(text) + 1)
        end = draw.randrange(start, len(text) + 1)
        new = "".join(draw.choices(PARTS, k=draw.randrange(3)))
        after, ids = bpe.encode_edit(text, plain.encode_ordinary(text), start, end, new)
        assert after == text[:start] + new + text[end:]
        assert ids == plain.encode_ordinary(after)


def test_columns(spark, path, plain):
    texts = [None, "", "a b", "a b", "long text " * 20_000]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = rows.select("doc_id", "text", byte_bpe.encoded(F.col("text"), path).alias("found"))
    for row in rows.withColumn("back", byte_bpe.decoded(F.col("found"), path)).collect():
        assert row.found == plain.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    assert rows.limit(0).count() == 0
