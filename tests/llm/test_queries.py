"""The queries over whole tables, compared with plain versions of what they promise."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def langs(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist(), strict=True))


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def held(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_quality_scores_hold_out_a_third(spark, folder, texts):
    found = by_id(queries.quality_scores(spark, folder), texts)
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert all(r.held_out == held(i, 3, 1) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for i, r in found.items())
    unseen = [found[x["doc_id"]].predicted == x["quality"] for x in labels if held(x["doc_id"], 3, 1) and x["quality"] is not None and x["doc_id"] in found]
    assert np.mean(unseen) > 0.8


def test_languages_hold_out_a_quarter(spark, folder, texts, langs):
    found = by_id(queries.document_languages(spark, folder), texts)
    assert all(r.held_out == held(i, 4, 2) and 0 <= r.score <= 1 for i, r in found.items())
    unseen = [found[i].lang_pred == lang for i, lang in langs.items() if held(i, 4, 2) and lang and re.search(r"[^\W\d_]", texts[i] or "")]
    assert np.mean(unseen) > 0.95


def test_line_digests(spark, folder, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, row in by_id(queries.documents_without_repeated_lines(spark, folder), texts).items():
        lines = (texts[i] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_byte_token_digests(spark, folder, texts):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(queries.byte_tokens(spark, folder), texts).items():
        ids = plain.encode_ordinary(texts[i] or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()


def test_packed_pieces_hold_every_token_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for row in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for i, rows in pieces.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_quality_measures(spark, folder, texts):
    for i, row in by_id(queries.quality_verdicts(spark, folder), texts).items():
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        again = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 400 else None
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert again is None or row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert not (row.base_failed and row.kept)
