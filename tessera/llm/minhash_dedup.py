"""Near-duplicate texts by chosen paths through MinHash sketches, confirmed on whole shingle sets.

A text's set holds the hashes of its distinct word shingles. Texts are linked when
their sets have a Jaccard similarity of ``percent`` or more, and linked texts
form groups. The work is done in two steps:

1. *Candidates.* Every tree puts the texts into nodes by one minwise token. A node
   with more than ``SMALL_NODE`` texts branches by a further token that the node
   chooses, and so on; small nodes compare the sketches of all their texts. Two
   texts with similarity J stay together for d levels with probability J^d, and 16
   independent trees find a pair of similarity 0.85 with a probability above
   0.9999 down to 4 levels, and of 0.99 at the last one. Texts that are still
   together in a large node at the last level count as candidates of each other.
2. *Confirmation.* Chains of candidates form clusters, and within these every link
   is decided on the whole sets. Large clusters are cut into blocks that share a few
   texts. What isn't linked to the largest group after that is compared with all blocks.

Texts with equal sets count once, so a group of copies costs one set, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.llm.shared import evaluated_once, persisted, raw_texts, struct

TREES = 16
LEVELS = 8
SKETCH_BYTES = 64
#: Equal sketch bytes from which a pair is a candidate; a pair of similarity 0.85 has fewer once in 100,000 times.
LEAST_EQUAL = 40
SMALL_NODE = 64
TOKENS_AT_ONCE = 1 << 13
#: Texts and shingles of a cluster that one task compares, at most, and texts that all blocks of a cluster share.
BLOCK_TEXTS, BLOCK_SHINGLES, SHARED_TEXTS = 512, 1 << 21, 16
#: Size of the filter of doc_ids in bits, and of the pieces that it is built in: 8 MB and 4 KB.
FILTER_BITS, BUCKET_BITS = 1 << 26, 1 << 15

_random = np.random.default_rng(11)
MASKS = _random.integers(0, 1 << 64, TREES + SKETCH_BYTES, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 64, TREES + SKETCH_BYTES, dtype=np.uint64) | np.uint64(1)


def shingle_set(raw: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text; none for a text without words.

    A-Z count as a-z, words end at ASCII white space, and a text shorter than a shingle is one shingle.
    """
    words = raw.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(joined[a:b - 1]) for a, b in zip([0, *ends], ends[size - 1:], strict=False)], dtype=np.uint64))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    least = np.full(len(MASKS), np.iinfo(np.uint64).max)
    for first in range(0, len(tokens), TOKENS_AT_ONCE):
        some = tokens[first:first + TOKENS_AT_ONCE, None]
        np.minimum(least, ((some ^ MASKS) * FACTORS).min(axis=0), out=least)
    return least


SKETCHED = T.StructType([*struct(n_shingles="long", node="binary").fields, T.StructField("roots", T.ArrayType(T.LongType())), *struct(bytes="binary").fields])


def sketched(text: Column, shingle_words: int) -> Column:
    """Set size, set digest (``node``), first node in every tree, and sketch bytes of each text."""
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in raw_texts(texts):
            tokens = shingle_set(raw, shingle_words)
            least = sketch(tokens)
            rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), least[:TREES].view(np.int64).tolist(),
                         (least[TREES:] >> np.uint64(40)).astype(np.uint8).tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()), strict=True)],
                                          SKETCHED.names)

    return evaluated_once(of, SKETCHED)(text)


LINKS = struct(a="binary", b="binary")


#: A candidate pair (a, b), or a text (a) that goes on to a place of the next level.
STEPS = struct(a="binary", b="binary", place="long", bytes="binary")


def links_in_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of rows (crowded, place, node, bytes) sorted by place; rows of crowded places pass through.

    A pair in which both are like the first text of their place is left out, as that text links them.
    """
    tail = None
    for batch in batches:
        on = batch.filter(batch["crowded"])
        yield pa.record_batch([on["node"], pa.nulls(len(on), pa.binary()), on["place"], on["bytes"]], STEPS.names)
        batch = batch.filter(pc.invert(batch["crowded"]))
        table = pa.Table.from_batches([batch]) if tail is None else pa.concat_tables([tail, pa.Table.from_batches([batch])]).combine_chunks()
        places = table["place"].to_numpy()
        last = int(np.searchsorted(places, places[-1])) if len(places) else 0
        yield from _pairs(table.slice(0, last))
        tail = table.slice(last)
    if tail is not None:
        yield from _pairs(tail)


def _pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    places, nodes = table["place"].to_numpy(), table["node"].combine_chunks()
    sketches = np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype=np.uint8).reshape(len(places), -1)

    def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (sketches[one] == sketches[other]).sum(axis=1) >= LEAST_EQUAL

    first = np.searchsorted(places, places)
    rows = np.flatnonzero(first != np.arange(len(places)))
    like_first = np.ones(len(places), dtype=bool)
    like_first[rows] = alike(rows, first[rows])
    found = [(rows[like_first[rows]], first[rows[like_first[rows]]])]
    apart = 1
    while len(rows := rows[rows - apart > first[rows]]):
        own = rows[~(like_first[rows] & like_first[rows - apart])]
        own = own[alike(own, own - apart)]
        found.append((own, own - apart))
        apart += 1
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    yield pa.record_batch([nodes.take(pa.array(a)), nodes.take(pa.array(b)), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.binary())], STEPS.names)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all texts which may be similar, from distinct ``sets`` (node, roots, bytes)."""
    rows = sets.select("node", "bytes", F.posexplode("roots").alias("tree", "root")).select(
        F.xxhash64("tree", "root").alias("place"), "node", "bytes")
    links = None
    for level in range(1, LEVELS + 1):
        large = persisted(rows.groupBy("place").count().where(F.col("count") > SMALL_NODE).select("place", F.lit(True).alias("crowded")), "large-nodes")
        # a crowded place chooses the token by which its texts branch
        byte = F.substring("bytes", (F.pmod(F.xxhash64("place", F.lit(level)), F.lit(SKETCH_BYTES)) + 1).cast("int"), F.lit(1))
        branch = F.xxhash64("place", byte) if level < LEVELS else F.col("place")
        dealt = rows.join(large, "place", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        dealt = dealt.select("crowded", F.when(F.col("crowded"), branch).otherwise(F.col("place")).alias("place"), "node", "bytes")
        # texts of a crowded place are spread over all tasks
        dealt = dealt.repartition(F.when(F.col("crowded"), F.xxhash64("node")).otherwise(F.col("place"))).sortWithinPartitions("place", "node")
        steps = persisted(dealt.mapInArrow(links_in_nodes, STEPS), "steps")
        found, rows = steps.where("b is not null").select("a", "b"), steps.where("b is null").select("place", F.col("a").alias("node"), "bytes")
        if level == LEVELS:  # the place itself connects its texts, as a node that is no text
            found = found.union(rows.select("node", F.unhex(F.hex("place"))))
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
    return links.distinct()


def likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id isn't in ``wanted``, so that few texts are shuffled to meet it.

    The filter has one bit for each of ``FILTER_BITS`` hashes. With very many ids it lets more pass, never fewer.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bucket, bit = (at / BUCKET_BITS).cast("int"), (at % BUCKET_BITS).cast("int")
    filters = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(filters), bucket == F.col("bucket"))
    return found.where(F.call_function("shiftright", byte, bit % 8) % 2 == 1).select(docs.columns)


def similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all similar sets: none is looked at again for a group that it is in."""
    sizes, waiting, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    while len(waiting) > 1:
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            own = queue.pop()
            close = waiting[100 * np.minimum(sizes[waiting], sizes[own]) >= percent * np.maximum(sizes[waiting], sizes[own])]
            if not len(close):
                continue
            theirs, mine = np.concatenate([sets[i] for i in close]), sets[own]
            shared = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            common = np.add.reduceat(shared.astype(np.int64), np.concatenate([[0], np.cumsum(sizes[close])[:-1]]))
            near = close[100 * common >= percent * (sizes[close] + sizes[own] - common)]
            links += [(int(own), int(other)) for other in near]
            queue += near.tolist()
            waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all similar sets of each cluster, from (cluster, node, tokens)."""
    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].combine_chunks()
        pairs = similar([np.frombuffer(t, dtype=np.uint64) for t in group["tokens"].to_pylist()], percent)
        a, b = (pa.array([pair[side] for pair in pairs], pa.int64()) for side in (0, 1))
        return pa.table([nodes.take(a), nodes.take(b)], LINKS.names)

    def compared(cells: DataFrame, *cell: str) -> DataFrame:
        return cells.select(*cell, "node", "tokens").groupBy(*cell).applyInArrow(compare, LINKS)

    shingles = F.length("tokens") / 8
    cuts = members.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(shingles) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = members.join(cuts, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cut = persisted(dealt.where("blocks > 1"), "large-clusters")
    links = persisted(compared(dealt.where("blocks = 1"), "cluster"), "links")
    if cut.isEmpty():
        return links
    # the texts with the smallest digests of a cluster go into all of its blocks
    shared = cut.groupBy("cluster").agg(F.slice(F.sort_array(F.collect_set(F.when(F.col("block") == 0, F.col("node")))), 1, SHARED_TEXTS).alias("nodes"))
    shared = cut.join(shared.select("cluster", F.explode("nodes").alias("node")), ["cluster", "node"])
    copies = shared.withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
    within = persisted(compared(cut.unionByName(copies.select(cut.columns)), "cluster", "block"), "links")
    groups = cut.select("cluster", "node", "blocks").join(connected_components(within), "node", "left").withColumn("group", F.coalesce("component", "node"))
    groups = persisted(groups.select("cluster", "node", "group", "blocks"), "groups")
    largest = groups.groupBy("cluster", "group").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("group", F.struct("n", "group")).alias("group"))
    others = groups.join(largest, ["cluster", "group"], "left_anti")
    chunks = others.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("chunks"))
    asked = cut.join(others.select("cluster", "node"), ["cluster", "node"]).join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked_of = cut.join(chunks, "cluster").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    across = compared(asked.unionByName(asked_of.select(asked.columns)).dropDuplicates(["cluster", "block", "chunk", "node"]), "cluster", "block", "chunk")
    return links.union(within).union(persisted(across, "links"))


def minhash_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document (doc_id, text).

    The component id is the smallest doc_id that links reach; the document that has it
    is kept. A null or empty text has no shingles and is linked with nothing. Documents
    without a doc_id link nothing, get the id of a group with their set, and are not kept.
    Repeated rows get the same answer; different texts may share a doc_id.
    """
    def tokens_of(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(raw, shingle_words).tobytes() for raw in raw_texts(texts)]
        return pa.StructArray.from_arrays([pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())], ["node", "tokens"])

    found = persisted(docs.select("doc_id", sketched(F.col("text"), shingle_words).alias("set")).select("doc_id", "set.*"), "sketches")
    some = found.where("n_shingles > 0 and doc_id is not null")
    heads = persisted(some.groupBy("node").agg(F.min("doc_id").alias("head"), F.first("roots").alias("roots"), F.first("bytes").alias("bytes")), "sets")
    clusters = connected_components(candidate_links(heads)).withColumnRenamed("component", "cluster")
    wanted = persisted(heads.select("node", "head").join(clusters, "node"), "clusters")
    # only texts with candidates are read again, for their whole sets
    tokens = evaluated_once(tokens_of, struct(node="binary", tokens="binary"))
    again = likely(docs.select("doc_id", "text"), wanted.select(F.col("head").alias("doc_id"))).join(wanted.withColumnRenamed("head", "doc_id"), "doc_id").select("cluster", "node", tokens("text").alias("set"))
    members = persisted(again.where("node = set.node").select("cluster", "node", "set.tokens").dropDuplicates(["node"]), "members")
    groups = heads.select("node", "head").join(connected_components(confirmed_links(members, percent)), "node", "left")
    groups = persisted(groups.select("node", "head", F.coalesce("component", "node").alias("group")), "groups")
    firsts = groups.groupBy("group").agg(F.min("head").alias("component_id"))
    named = found.select("doc_id", "n_shingles", "node").join(groups.join(firsts, "group").select("node", "component_id"), "node", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
