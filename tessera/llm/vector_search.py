"""Nearest vectors by largest inner product, with an adaptive scan of dimensions.

Vectors are dealt to lists by their nearest centre. A query looks into the lists
nearest to it first, and then into every other list that may hold a larger inner
product than the k-th best so far, by the list's centre and radius. One more
coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance. Vectors are rotated at random and stored in
blocks of columns. After each block, a hypothesis test compares a candidate's
partial distance with what would be expected of a vector as near as the k-th
best so far; candidates that fail are abandoned, and most never have their
later columns read.

Equal vectors count as one, with their smallest ids, so that a very common
vector makes no large list. Long lists are searched in blocks, and their queries
in groups, each pair in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import persisted

COLUMNS_AT_ONCE = 16
QUERIES_AT_ONCE = 64
FOUND = T.StructType([T.StructField("query", T.LongType()), T.StructField("item", T.LongType()), T.StructField("score", T.DoubleType())])


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) that can be compared: finite and not zero."""
    own = vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return own.where(~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0)).distinct()


def usual_length(vectors: DataFrame) -> int:
    """The most frequent number of components."""
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return common.n if common else 0


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of double precision from an array of equally long lists."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the lists, the rotation, and the length that all vectors are brought to."""

    centres: np.ndarray
    rotation: np.ndarray
    length: float

    def placed(self, rows: np.ndarray, queries: bool = False) -> np.ndarray:
        """Rotated vectors with the coordinate that makes them equally long; that of a query is 0."""
        if queries:
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True) * self.length
            more = np.zeros(len(rows))
        else:
            more = np.sqrt(np.maximum(self.length ** 2 - (rows ** 2).sum(axis=1), 0))
        return np.column_stack([rows, more]) @ self.rotation

    def nearest(self, rows: np.ndarray, lists: int) -> np.ndarray:
        """Numbers of the nearest lists of each placed row."""
        far = (self.centres ** 2).sum(axis=1) - 2 * rows @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :lists]

    def middles(self) -> np.ndarray:
        """Centres of the lists among the given vectors."""
        return (self.centres @ self.rotation.T)[:, :-1]


def fit(items: DataFrame, n_items: int, n_lists: int, sample: int, rounds: int = 8, seed: int = 7) -> VectorIndex:
    """Index with centres from a bounded sample of about ``sample`` vectors; the length comes from all."""
    length = items.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()[0]
    drawn = F.pmod(F.xxhash64("item"), F.lit(1 << 30)) / (1 << 30) * n_items < sample
    rows = matrix(items.where(drawn | (F.col("item") == items.agg(F.min("item")).first()[0])).orderBy("item").select("embedding").toArrow()["embedding"])
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(rows.shape[1] + 1,) * 2))[0]
    index = VectorIndex(np.zeros((1, len(rotation))), rotation, length)
    placed = index.placed(rows)
    centres = placed[random.permutation(len(placed))[:n_lists]]
    for _ in range(rounds):
        nearest = VectorIndex(centres, rotation, length).nearest(placed, 1)[:, 0]
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, placed)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return VectorIndex(centres, rotation, length)


def scan(candidates: np.ndarray, queries: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Which ``candidates`` may be among the ``k`` nearest to each query: one row of booleans for each.

    Rotation spreads a distance evenly, so its part in the first d of D columns
    estimates d/D of it, with an error that shrinks with the root of d. A
    candidate is abandoned when its part is too large for a vector within the
    k-th best distance, allowing ``slack`` standard errors. The later columns of
    a candidate that all queries abandoned are never read.
    """
    n_queries, columns = queries.shape
    if len(candidates) <= k:
        return np.ones((n_queries, len(candidates)), dtype=bool)
    rows, partial = np.arange(len(candidates)), np.zeros((n_queries, len(candidates)))
    rounding = 1e-9 * (queries ** 2).sum(axis=1, keepdims=True)
    for first in range(0, columns, COLUMNS_AT_ONCE):
        done = min(first + COLUMNS_AT_ONCE, columns)
        theirs, own = candidates[rows, first:done], queries[:, first:done]
        partial += (theirs ** 2).sum(axis=1) + (own ** 2).sum(axis=1, keepdims=True) - 2 * own @ theirs.T
        if first == 0:  # the most promising ones set the limit
            best = np.argpartition(partial, k - 1, axis=1)[:, :k]
            gaps = candidates[best] - queries[:, None]
            limit = (gaps ** 2).sum(axis=2).max(axis=1, keepdims=True)
        allowed = (1 + slack / np.sqrt(done)) ** 2 if done < columns else 1
        partial[partial > limit * done / columns * allowed + rounding] = np.inf
        alive = np.isfinite(partial).any(axis=0)
        rows, partial = rows[alive], partial[:, alive]
    near = np.zeros((n_queries, len(candidates)), dtype=bool)
    near[:, rows] = np.isfinite(partial)
    np.put_along_axis(near, best, True, axis=1)
    return near


def nearest_lists(embedding: Column, index: VectorIndex, lists: int, queries: bool) -> Column:
    """Numbers of the lists nearest to each vector."""
    def find(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        return pa.array(list(index.nearest(index.placed(matrix(vectors), queries), lists).astype(np.int32)), pa.list_(pa.int32()))

    return F.arrow_udf(find, T.ArrayType(T.IntegerType()))(embedding)


def radii(listed: DataFrame, index: VectorIndex) -> np.ndarray:
    """Largest distance of a vector from the centre of its list; -inf for a list without vectors."""
    middles = index.middles()

    def distance(vectors: pa.Array, lists: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.float64())
        return pa.array(np.linalg.norm(matrix(vectors) - middles[lists.to_numpy()], axis=1))

    far = F.arrow_udf(distance, T.DoubleType())("embedding", "list")
    found = np.full(len(middles), -np.inf)
    for row in listed.select("list", far.alias("far")).groupBy("list").agg(F.max("far").alias("far")).toLocalIterator():
        found[row.list] = row.far
    return found


def promising_lists(embedding: Column, least: Column, index: VectorIndex, reach: np.ndarray, searched: int) -> Column:
    """Lists beyond the ``searched`` nearest ones that may hold an inner product of ``least`` or more.

    No vector of a list has a larger one than its centre has, plus the query's length times the radius.
    """
    middles = index.middles()

    def find(vectors: pa.Array, scores: pa.Array) -> pa.Array:
        found = []
        for first in range(0, len(vectors), QUERIES_AT_ONCE):
            rows = matrix(vectors[first:first + QUERIES_AT_ONCE])
            lengths = np.linalg.norm(rows, axis=1, keepdims=True)
            most = rows @ middles.T + lengths * (reach + 1e-9 * index.length)
            np.put_along_axis(most, index.nearest(index.placed(rows, True), searched), -np.inf, axis=1)
            limits = scores[first:first + QUERIES_AT_ONCE].to_numpy()
            found += [np.flatnonzero((own >= limit) & (own > -np.inf)).astype(np.int32) for own, limit in zip(most, limits, strict=True)]
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(find, T.ArrayType(T.IntegerType()))(embedding, least)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, rows_per_list: int = 2048, probed: int = 32,
           sample: int = 20_000, rows_at_once: int = 4096, slack: float = 2.1) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query doesn't find its own id. Ties
    go to the smaller vec_id. ``probed`` is the number of lists that a query looks
    into first, and there are at least as many; how many more it needs depends on
    the vectors, up to all of them. Scores are exact on the given vectors.
    Vectors that are null, zero, not finite or of another length than most of the table take no part.
    """
    vectors, queries = usable(vectors), usable(queries)
    length = usual_length(vectors)
    vectors, queries = (rows.where(F.size("embedding") == length) for rows in (vectors, queries))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    copies = vectors.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    items = persisted(copies.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("item", F.col("ids")[0]), "vectors")
    asked = persisted(queries.groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries")
    n_items = items.count()
    answer = "query_id long, rank int, vec_id long, score double"
    if not n_items:
        return vectors.sparkSession.createDataFrame([], answer)
    index = fit(items, n_items, max(probed, n_items // rows_per_list), sample)
    lists = min(len(index.centres), probed)
    listed = items.select("item", "embedding", nearest_lists(F.col("embedding"), index, 1, False)[0].alias("list"))
    probes = asked.select("query", "embedding", F.lit(float("-inf")).alias("least"), F.explode(nearest_lists(F.col("embedding"), index, lists, True)).alias("list"))
    listed = persisted(listed, "lists")

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / rows_at_once).cast("int").alias(name))

    def dealt(rows: DataFrame, cuts: DataFrame, own: str, other: str, key: str) -> DataFrame:
        """Each row in one part of its own side, and in all parts of the other."""
        cut = rows.join(F.broadcast(cuts), "list").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return cut.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def look(block: pa.Table, group: pa.Table) -> pa.Table:
        if not len(block) or not len(group):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], FOUND.names)
        rows, wanted = matrix(block["embedding"]), matrix(group["embedding"])
        placed, points = index.placed(rows), index.placed(wanted, True)
        ids, found = block["item"].to_numpy(), []
        for first in range(0, len(points), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            asking = zip(group["query"][some].to_pylist(), group["least"][some].to_pylist(), wanted[some], scan(placed, points[some], k + 1, slack), strict=True)
            for query, least, own, near in asking:
                at = np.flatnonzero(near)
                scores = rows[at] @ own
                at, scores = at[scores >= least], scores[scores >= least]
                best = np.lexsort((ids[at], -scores))[:k + 1]
                found.append((np.full(len(best), query), ids[at][best], scores[best]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], FOUND.names)

    def looked_up(probes: DataFrame) -> DataFrame:
        """The best of each list for the queries that look into it, if they reach ``least``."""
        cuts, cell = parts(listed, "blocks").join(parts(probes, "groups"), "list"), ["list", "blocks", "groups"]
        asking = dealt(probes, cuts, "groups", "blocks", "query").groupBy(cell)
        return dealt(listed, cuts, "blocks", "groups", "item").groupBy(cell).cogroup(asking).applyInArrow(look, FOUND)

    best = Window.partitionBy("query").orderBy(F.desc("score"), "item")

    def leading(found: DataFrame) -> DataFrame:
        return found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)

    found = leading(looked_up(persisted(probes, "probes")))
    if lists < len(index.centres):
        found = persisted(found, "found")
        least = asked.join(found.where(F.col("nth") == k + 1).select("query", "score"), "query", "left").select(
            "query", "embedding", F.coalesce("score", F.lit(float("-inf"))).alias("least"))
        more = promising_lists(F.col("embedding"), F.col("least"), index, radii(listed, index), lists)
        more = persisted(least.select("query", "embedding", "least", F.explode(more).alias("list")), "more-probes")
        found = leading(found.drop("nth").unionByName(looked_up(more)))
    found = found.join(items.select("item", "ids"), "item")
    near = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id")))))
    answers = found.groupBy("query").agg(F.slice(F.array_sort(near), 1, k + 1).alias("near"))
    each = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").join(answers, "query")
    others = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return each.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
