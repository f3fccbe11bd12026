import random
import re
from collections import defaultdict

from tessera.llm.line_dedup import drop_repeated_lines

WHITE = " \t\n\v\f\r"


def plain_dedup(docs):
    """Text that stays, lines before and lines dropped, by document."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        found[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return found


def made_documents():
    """Documents made up for the test from few lines, so that many repeat."""
    draw = random.Random(3)
    lines = [f"{'Ä' if i % 3 else 'A'} line number {i} that is long enough" for i in range(25)]
    lines += ["short", "", "  ", "ä" * 19, "ä" * 20, "a" * 19 + " ", "B" * 20, "b" * 20 + "\r", " " + "c" * 19]
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))) for i in draw.sample(range(-50, 400), 120)]
    return docs + [(500, None), (501, ""), (502, "\n\n"), (503, "\n".join(lines * 300)), (504, "only here, never repeated at all")]


def test_equals_plain_dedup(spark):
    docs = made_documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, lines string")
    found = drop_repeated_lines(frame.select("doc_id", "text"), batches=5, fanout=2)
    assert {r.doc_id: tuple(r.lines) for r in found.collect()} == plain_dedup(docs)


def test_repeated_rows_and_missing_ids(spark):
    """Rows of one document count once, and rows without an id count for nothing."""
    line = "this line is repeated often enough"
    docs = [(1, line), (1, line), (None, line), (2, line)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.lines.n_dropped for r in found) == [0, 0, 0, 0]
    found = drop_repeated_lines(spark.createDataFrame([*docs, (3, line)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.lines.n_dropped) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_other_columns_may_have_any_name(spark):
    frame = spark.createDataFrame([(1, "a", 5, 6)], "doc_id long, text string, dropped_lines int, doc int")
    row = drop_repeated_lines(frame).first()
    assert (row.doc_id, row.dropped_lines, row.doc, row.lines.text) == (1, 5, 6, "a")
