"""Removal of lines that repeat across documents, by levelled sorted runs.

What is known about lines is kept in runs: tables of line keys, sorted by key,
each row with the number of documents that hold the line and the largest of
them. Documents come in batches. Each new batch is anti-joined with the runs,
which drops lines that the runs have settled already, and the rest becomes a
run of its own. When a level holds ``fanout`` runs, they are merged into one run
of the next level, so a line is rewritten only a few times however many batches
arrive.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case; keys are compared by 128-bit hashes. A line of at least
``min_chars`` characters that at least ``min_docs`` documents hold stays only in
the largest doc_id holding it. Documents without a doc_id count for no line and
keep all of theirs. A null or empty text is one empty line.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import evaluated_once, persisted, raw_texts, struct

WHITE_SPACE = b" \t\n\v\f\r"


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is too short to count."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(text: Column, min_chars: int) -> Column:
    """Array of the different line hashes of each text."""
    def hashes(texts: pa.Array) -> pa.Array:
        found = ({line_hash(line, min_chars) for line in raw.split(b"\n")} - {None} for raw in raw_texts(texts))
        return pa.array([sorted(x) for x in found], pa.list_(pa.binary()))

    return F.arrow_udf(hashes, T.ArrayType(T.BinaryType()))(text)


def without_lines(text: Column, dropped: Column, min_chars: int) -> Column:
    """Struct of the text that stays, its number of lines before, and the number dropped."""
    fields = struct(text="string", n_lines="long", n_dropped="long")

    def strip(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, before, gone = [], [], []
        for raw, hashes in zip(raw_texts(texts), dropped.to_pylist(), strict=True):
            if not hashes:
                kept.append(raw)
                before.append(raw.count(b"\n") + 1)
                gone.append(0)
                continue
            lines, away = raw.split(b"\n"), set(hashes)
            stay = [line for line in lines if line_hash(line, min_chars) not in away]
            kept.append(b"\n".join(stay))
            before.append(len(lines))
            gone.append(len(lines) - len(stay))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
        return pa.StructArray.from_arrays(columns, fields.names)

    return evaluated_once(strip, fields)(text, dropped)


class LineRuns:
    """Levelled sorted runs of (line, docs, top): how many documents hold a line, and the largest."""

    def __init__(self, min_docs: int = 3, fanout: int = 3):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        """Rows of all runs; a line may have a row in several."""
        rows = None
        for run in (run for level in self.levels for run in level):
            rows = run if rows is None else rows.unionByName(run)
        return rows

    def _write(self, rows: DataFrame, level: int) -> None:
        """Add a sorted run to a level, and merge the level into the next one when it is full."""
        merged = rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("top").alias("top"))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(persisted(merged.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            together = full[0]
            for run in full[1:]:
                together = together.unionByName(run)
            self._write(together, level + 1)

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents: one row (doc_id, line) for each line of each document.

        A line that a run has in enough documents, with a larger one than any
        of the batch, is settled: more rows wouldn't change what happens to it.
        """
        new = batch.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("top"))
        if (known := self.all()) is not None:
            settled = known.where(F.col("docs") >= self.min_docs).alias("known")
            new = new.alias("new").join(settled, F.expr("new.line = known.line and new.top <= known.top"), "left_anti")
        self._write(new, 0)

    def repeated(self) -> DataFrame:
        """Lines that enough documents hold, with the largest of these."""
        return self.all().groupBy("line").agg(F.sum("docs").alias("docs"), F.max("top").alias("top")).where(F.col("docs") >= self.min_docs)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 3) -> DataFrame:
    """``docs`` with ``lines``: the text that stays, n_lines and n_dropped.

    The documents enter the runs in ``batches`` by descending doc_id, so that
    most repeated lines are settled early.
    """
    held = docs.where("doc_id is not null").select("doc_id", F.explode(line_hashes(F.col("text"), min_chars)).alias("line")).distinct()
    held = persisted(held, "lines")
    cuts = held.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs, above = LineRuns(min_docs, fanout), None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        part = held if cut is None else held.where(F.col("doc_id") > cut)
        runs.add(part if above is None else part.where(F.col("doc_id") <= above))
        above = cut
    repeated = persisted(runs.repeated(), "repeated-lines")  # as a table, so that Spark can broadcast it if small, or else split a very common line
    dropped = held.join(repeated, "line").where("doc_id < top").groupBy("doc_id").agg(F.collect_list("line").alias("dropped_lines"))
    # the document's own columns stay together, whatever they are called
    found = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("doc")).join(dropped.hint("shuffle_hash"), "doc_id", "left")
    return found.select(*(F.col("doc")[c].alias(c) for c in docs.columns), without_lines(F.col("doc.text"), F.col("dropped_lines"), min_chars).alias("lines"))
