import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

TEXTS = [None, "", "Hello, World's end", "a b c\x1cd", "don't 1234 ΟΔΟΣ İ", "é ́x <|endoftext|>", "w" * 3000, "a\x01 \x01 \x01\x01b", "many words " * 9000, "same text", "same text"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_curve_visits_neighbours():
    """Sorted by index, all points of a small grid follow each other in single steps."""
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = packing.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_lies_in_one_piece(spark, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = [(i, t) for i, t in enumerate(TEXTS * 3)]
    pieces = packing.pack(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, ids int"), path).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) and p.start == len(whole[p.doc_id])
        whole[p.doc_id] += ids
    assert dict(whole) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in docs}
    assert all(p.doc_tokens == len(whole[p.doc_id]) for p in pieces)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(sequences[p.sequence_id])
        sequences[p.sequence_id].append(p.length)
    assert all(n <= 2048 and n & (n - 1) == 0 for n in map(sum, sequences.values()))


def test_repeated_rows_missing_ids_and_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert packing.pack(docs, path).selectExpr("sum(length)").first()[0] == 8
    assert packing.pack(docs.limit(0), path).count() == 0
