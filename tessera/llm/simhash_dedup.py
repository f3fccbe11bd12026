"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint is the bitwise majority over the hashes of its word
shingles. Texts whose fingerprints differ in at most two bits are linked, and
linked texts form groups.

The index has a table for each of the two 32-bit segments of a fingerprint, keyed by the
segment's value. Two fingerprints that differ in at most two bits differ in at most one bit of
some segment. So each fingerprint looks its neighbours up under the values in the
Hamming ball of radius 1 around each of its segments, and the whole distance of every match is
verified. Of two values that differ in a bit, the one without the bit looks up the other.

Large groups of near copies share segments, and would make very many pairs there. Fingerprints
that look into such a crowded place are entered under every value of the ball around the
whole fingerprint instead, where at most 65 different ones can meet and all are
linked to the first.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.llm.shared import persisted, raw_texts

#: Fingerprints under one segment value from which on it is crowded.
CROWDED = 64
VOTES_AT_ONCE = 1 << 16


def fingerprint(raw: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    each time, and a text shorter than a shingle is one shingle.
    """
    words = raw.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[size - 1:], strict=False)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[first:first + VOTES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each text of a column; a null text has no words."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(raw, shingle_words, seed) for raw in raw_texts(texts)], pa.int64())

    return F.arrow_udf(of, T.LongType())(text)


def place(fingerprint: Column, segment: Column) -> Column:
    """Key of a fingerprint in the table of segment 0, its upper half, or 1."""
    value = F.when(segment == 0, F.shiftrightunsigned(fingerprint, 32)).otherwise(fingerprint.bitwiseAND(F.lit((1 << 32) - 1)))
    return value * 2 + segment


def with_bit(fingerprint: Column, bit: Column) -> Column:
    return fingerprint.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def near_links(heads: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of nodes that connect all fingerprints within ``max_bits`` of each other.

    ``heads`` has different fingerprints, each with its node.
    """
    def apart(one: Column, other: Column) -> Column:
        return F.bit_count(one.bitwiseXOR(other))

    table = heads.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("segment"), "node").select(
        place(F.col("node.fingerprint"), F.col("segment")).alias("place"), F.col("node").alias("b"))
    table = persisted(table, "segments")
    # the values of both segments, then those with each missing bit
    balls = heads.select("node", F.explode(F.sequence(F.lit(-2), F.lit(63))).alias("bit"))
    own, bit = F.col("node.fingerprint"), F.col("bit")
    near = F.when(bit < 0, own).otherwise(with_bit(own, F.greatest(bit, F.lit(0))))
    segment = F.when((bit == -2) | (bit >= 32), 0).otherwise(1)
    asked = balls.where((bit < 0) | (near != own)).select(place(near, segment).alias("place"), F.col("node").alias("a"))
    crowded = persisted(table.groupBy("place").count().where(F.col("count") > CROWDED).select("place"), "crowded")
    # Spark takes the values asked for as no larger than the file they come from, and would broadcast them
    met = asked.hint("merge").join(table.join(crowded, "place", "left_anti"), "place").where("a <> b")
    links = met.where(apart(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_bits).select("a", "b").distinct()
    if crowded.isEmpty():
        return links
    many = persisted(asked.join(crowded, "place", "left_semi").select(F.col("a").alias("node")).distinct(), "crowd")
    if max_bits == 1:  # one of a pair is the other with one more bit
        wider = many.select(F.col("node").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
        wider = wider.select("a", with_bit(F.col("a.fingerprint"), F.col("bit")).alias("near")).where("near <> a.fingerprint")
        return links.union(wider.hint("merge").join(many.select(F.col("node.fingerprint").alias("near"), F.col("node").alias("b")), "near").select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.uint64(1 << b).astype(np.int64).item()) for b in range(64)])
    entry = Window.partitionBy("entry")
    entered = many.select("node", F.explode(flips).alias("flip")).select("node", F.col("node.fingerprint").bitwiseXOR(F.col("flip")).alias("entry"))
    entered = entered.withColumn("first", F.min("node").over(entry)).where("node <> first")
    return links.union(entered.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Rows of ``prints`` (doc_id, fingerprint) with ``component_id``.

    The component id is the smallest doc_id that links reach. Rows without a
    doc_id link nothing, and get the group of their fingerprint if it has one.
    Equal fingerprints count once, so groups of copies cost one fingerprint.
    """
    groups = linked_fingerprints(prints, max_bits).select("fingerprint", F.col("head.doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left")


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint of a row with a doc_id, and the ``head`` of its group.

    The head is the smallest doc_id with its fingerprint, as different texts
    may share a doc_id without being alike.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("segment balls of radius 1 find distances of 0, 1 or 2 bits")
    heads = persisted(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    heads = heads.select("fingerprint", F.struct("doc_id", "fingerprint").alias("node"))
    if not max_bits:
        return heads.select("fingerprint", F.col("node").alias("head"))
    links = near_links(heads, max_bits)
    return heads.join(connected_components(links).hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("head"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document (doc_id, text)."""
    prints = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    return near_duplicate_groups(persisted(prints, "prints"), max_bits).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without their near copies: of each group the smallest doc_id stays.

    Different texts that share a doc_id are judged each on its own, and
    documents without a doc_id stay, as nothing tells them apart.
    """
    prints = persisted(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    heads = linked_fingerprints(prints, max_bits).select("head.*").distinct().groupBy("doc_id").agg(F.collect_set("fingerprint").alias("heads"))
    shared = prints.groupBy("doc_id").agg((F.min("fingerprint") < F.max("fingerprint")).alias("shared"))
    # both tables have a row for each document; by the size of their compressed files Spark would broadcast them
    kept = heads.join(shared.hint("merge"), "doc_id")
    own = [docs[c] for c in docs.columns]
    found = docs.select("doc_id", F.struct(*own).alias("doc")).join(kept.hint("merge"), "doc_id")
    # Only texts that share their doc_id need their fingerprint again.
    again = fingerprints(F.when(F.col("shared"), F.col("doc.text")), shingle_words)
    found = found.withColumn("fingerprint", F.when(F.col("shared"), again).otherwise(F.col("heads")[0]))
    firsts = found.where(F.array_contains("heads", F.col("fingerprint"))).dropDuplicates(["doc_id", "fingerprint"]).select("doc.*")
    return firsts.unionByName(docs.where("doc_id is null"))
