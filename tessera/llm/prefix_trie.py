"""Shared beginnings of conversations, as the nodes of a prefix tree.

Every turn has a fixed-width id, so a conversation is a string of bytes, and the tree
of all conversations is a radix tree over these strings. Spark sorts the strings into
ranges; each task puts its range into an adaptive radix tree, whose nodes keep
their children in the smallest layout that holds them and whose paths are compressed. Only
depths that end a turn become nodes of the result.

A beginning that several ranges share is counted in parts. The ranges are contiguous,
so each task knows from its neighbours' outermost strings which of its nodes these are
and which part comes first; the parts are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import persisted, struct

WIDTH = 16
TURNS_PER_RANGE = 200_000
NO_ENDS = hashlib.sha256().hexdigest()


def turn(role: Column, text: Column) -> Column:
    """Fixed-width id of a turn, with the UTF-8 bytes of its text; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.md5(named.cast("binary"))).alias("id"), F.octet_length(text).cast("long").alias("bytes"))


def conversations(rows: DataFrame) -> DataFrame:
    """conv_id and ``turns`` in order, from one row for each turn (conv_id, turn, role, text).

    A null turn number comes first. Rows with the same number are put in order of role and text.
    """
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn"), F.lit(-1 << 63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: turn(t.role, t.text)).alias("turns"))


class Children:
    """Child nodes by byte: up to 16 in a list, up to 48 behind an index, more in a slot for every byte."""

    __slots__ = ("index", "slots")

    def __init__(self) -> None:
        self.index, self.slots = bytearray(), []

    def get(self, byte: int) -> Node | None:
        if len(self.slots) <= 16:
            at = self.index.find(byte)
            return self.slots[at] if at >= 0 else None
        if len(self.slots) <= 48:
            at = self.index[byte]
            return self.slots[at - 1] if at else None
        return self.slots[byte]

    def put(self, byte: int, node: Node) -> None:
        """Set or replace a child; a full layout grows to the next one."""
        slots = self.slots
        if len(slots) > 48:
            slots[byte] = node
        elif self.get(byte) is not None:
            slots[self.index.find(byte) if len(slots) <= 16 else self.index[byte] - 1] = node
        elif len(slots) < 16:
            self.index.append(byte)
            slots.append(node)
        elif len(slots) < 48:
            if len(slots) == 16:
                index = bytearray(256)
                for place, label in enumerate(self.index):
                    index[label] = place + 1
                self.index = index
            slots.append(node)
            self.index[byte] = len(slots)
        else:
            self.slots = [slots[place - 1] if place else None for place in self.index]
            self.slots[byte], self.index = node, bytearray()

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.slots if node is not None)


class Node:
    """A compressed path: bytes ``start`` to ``end`` of ``key``, which all strings below have in common."""

    __slots__ = ("start", "end", "key", "value", "children")

    def __init__(self, start: int, end: int, key: bytes, value: int | None = None) -> None:
        self.start, self.end, self.key, self.value, self.children = start, end, key, value, Children()


def insert(root: Node, key: bytes, value: int) -> None:
    """Put a string into the tree below ``root``; a string may be the beginning of another."""
    node, parent = root, None
    while True:
        part = key[node.start:node.end]
        if part != node.key[node.start:node.end]:
            theirs = node.key[node.start:node.start + len(part)]
            differing = int.from_bytes(part) ^ int.from_bytes(theirs)
            split = node.start + len(part) - (differing.bit_length() + 7) // 8
            above = Node(node.start, split, key)
            parent.children.put(key[node.start], above)
            above.children.put(node.key[split], node)
            node.start, node = split, above
        if len(key) == node.end:
            node.value = value
            return
        child = node.children.get(key[node.end])
        if child is None:
            node.children.put(key[node.end], Node(node.end, len(key), key, value))
            return
        node, parent = child, node


NODES = struct(place="binary", above="binary", conv_id="long", depth="long", parent_conv_id="long", n_convs="long", n_children="long", n_leaves="long",
               saved_tokens="long", ends_sha256="string")


def range_nodes(strings: list[tuple[bytes, list[int], int, int, str]], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Nodes of one sorted range of strings: (key, bytes of each turn, conversations, smallest of them, digest of them).

    ``before`` and ``after`` are the nearest strings of other ranges. Nodes shared
    with these have a ``place``, and nodes below such a node have it as ``above``.
    """
    root = Node(0, 0, b"")
    for at, (key, *_) in enumerate(strings):
        insert(root, key, at)
    outer = [(strings[0][0], before), (strings[-1][0], after)]
    common = [-1 if other is None else next((d for d in range(0, min(len(own), len(other)), WIDTH) if own[d:d + WIDTH] != other[d:d + WIDTH]),
                                            min(len(own), len(other))) for own, other in outer]
    rows: list[list] = []
    done: dict[int, tuple] = {}
    stack = [(root, False)]
    while stack:
        node, seen = stack.pop()
        if not seen:
            stack.append((node, True))
            stack += [(child, False) for child in node.children]
            continue
        n, least, leaves, saved, tops = 0, None, 0, 0, []
        if node.value is not None:
            _, sizes, n, least, ends = strings[node.value]
        for child in node.children:
            more, smallest, under, spared, top, sizes = done.pop(id(child))
            n, least, leaves, saved = n + more, smallest if least is None else min(least, smallest), leaves + under, saved + spared
            tops += top
        lowest = node.end // WIDTH
        for depth in range(lowest, -1 if node is root else node.start // WIDTH, -1):
            stop = depth * WIDTH
            earlier, later = (stop <= shared and node.key[:stop] == own[:stop] for shared, (own, _) in zip(common, outer, strict=True))
            length = sizes[depth - 1] if depth else 0
            place = hashlib.md5(node.key[:stop]).digest() if earlier or later else None
            # a part that isn't the first leaves what is counted once for a node to the first
            saved += n * length - (0 if earlier else length)
            leaves += not tops and not later
            for top in tops:
                rows[top][1], rows[top][4] = place, None if place else least
            whole = node.value is not None and stop == node.end
            rows.append([place, None, least, depth, None, n, sum(not rows[top][-1] for top in tops), leaves, saved, ends if whole else None, earlier])
            tops = [len(rows) - 1]
        done[id(node)] = n, least, leaves, saved, tops, sizes
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(list(zip(*rows, strict=True))[:-1], (
        pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()), strict=True)], NODES.names)


def prefix_nodes(convs: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turns), the empty one included.

    ``turns`` is an array of :func:`turn`. Columns: conv_id, the smallest that begins so; depth in
    turns; parent_conv_id, null at the root; n_convs; n_children; n_leaves, the childless nodes below
    and including it; saved_tokens, the bytes of text that are spared below and including it if
    every beginning is stored once; ends_sha256, of the ascending conv_ids that have no further turn.

    Rows without a conv_id take no part, null ``turns`` are none, and without conversations
    there is no node. Equal conversations stream through one task, which keeps only their digest.
    """
    turns = F.coalesce("turns", F.array().cast(T.ArrayType(struct(id="binary", bytes="long"))))
    # the array is copied out before it is joined to one string
    keyed = convs.where("conv_id is not null").select("conv_id", F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t.id)), "")).alias("key"),
                                                      F.transform(turns, lambda t: t.bytes).alias("sizes"))
    keyed = persisted(keyed, "conversations")
    n_ranges = int(keyed.agg(F.ceil(F.sum(F.size("sizes") + 1) / TURNS_PER_RANGE)).first()[0] or 1)
    ranged = persisted(keyed.repartitionByRange(n_ranges, "key").withColumn("range", F.spark_partition_id()), "ranges")
    outermost = ranged.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range").collect()
    neighbours = {row.range: (outermost[at - 1].last if at else None, outermost[at + 1].first if at + 1 < len(outermost) else None)
                  for at, row in enumerate(outermost)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, place, digest = [], None, None

        def finish() -> None:
            if digest:
                strings[-1][-1] = digest.hexdigest()

        for batch in batches:
            for number, key, sizes, conv_id in zip(*(batch[name].to_pylist() for name in ("range", "key", "sizes", "conv_id")), strict=True):
                if number == place and key == strings[-1][0]:
                    digest.update(b",%d" % conv_id)
                    strings[-1][2] += 1
                    continue
                finish()
                if number != place and strings:
                    yield range_nodes(strings, *map(as_bytes, neighbours[place]))
                    strings = []
                place, digest = number, hashlib.sha256(b"%d" % conv_id)
                strings.append([key, sizes, 1, conv_id, None])
        finish()
        if strings:
            yield range_nodes(strings, *map(as_bytes, neighbours[place]))

    streamed = ranged.repartition(n_ranges, "range").sortWithinPartitions("range", "key", "conv_id").select("range", "key", "sizes", "conv_id")
    nodes = persisted(streamed.mapInArrow(build, NODES), "nodes")
    parts = nodes.where("place is not null").groupBy("place", "depth").agg(
        F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    shared = persisted(parts.select(nodes.columns), "shared-nodes")
    whole = nodes.where("place is null").union(shared)
    above = shared.select(F.col("place").alias("above"), F.col("conv_id").alias("upper"))
    below = whole.where("above is not null").join(above, "above").withColumn("parent_conv_id", F.col("upper"))
    done = whole.where("above is null").unionByName(below.select(whole.columns))
    return done.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).drop("place", "above")


def as_bytes(key: bytes | None) -> bytes | None:
    return None if key is None else bytes(key)
