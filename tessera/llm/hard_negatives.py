"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are inner products of vectors in steps of 1 / ``STEPS``, so they are exact
integers, and ties are real. Anchors are clustered by direction. For each cluster the
candidates are sorted once, by the largest score that the angle to the cluster's centre
allows with any vector inside its cone. Every member then walks down that list and stops
when no later candidate can reach what it still needs, which certifies its result.

Spark deals candidates into blocks and anchors into groups, and a task meets one of each;
the best of every block are then merged. So neither side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import persisted, struct

STEPS = 256
BLOCK_ROWS = 1 << 13
GROUP_ANCHORS = 1 << 10
MEMBERS_OF_A_CLUSTER = 64
WALKED_AT_ONCE = 256
FOUND = struct(anchor_id="long", wish="int", vec_id="long", score="long")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vec_id, label and integer components of the rows that take part.

    Rows with a null id, label or vector, with a null or non-finite component, or of another length
    than most take no part. A zero vector does.
    """
    own = vectors.where("vec_id is not null and label is not null and embedding is not null").select("vec_id", "label", "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own = own.where(~F.coalesce(bad, F.lit(True))).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("steps"))
    own = persisted(own.distinct(), "vectors")
    common = own.groupBy(F.size("steps").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return own.where(F.size("steps") == (common.n if common else 0))


def clusters(anchors: np.ndarray, rounds: int = 5) -> Iterator[np.ndarray]:
    """Numbers of the anchors of each cluster, by direction."""
    units = anchors / np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1e-300)
    centres = units[::MEMBERS_OF_A_CLUSTER]
    for left in range(rounds, -1, -1):
        nearest = (units @ centres.T).argmax(axis=1)
        if left:
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, units)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
    for cluster in np.unique(nearest):
        yield np.flatnonzero(nearest == cluster)


def sorted_once(members: np.ndarray, candidates: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the candidates for a cluster, and the largest score of each with a member of length 1.

    A member lies within some angle of the centre; a candidate at a larger angle can't be nearer to it than the difference.
    """
    norms = np.linalg.norm(members, axis=1, keepdims=True)
    centre = (members / np.maximum(norms, 1e-300)).sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    cone = np.arccos(np.clip(members @ centre / np.maximum(norms[:, 0], 1e-300), -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1e-300), -1, 1))
    most = lengths * np.cos(np.maximum(angles - cone - 1e-7, 0))
    order = np.argsort(-most, kind="stable")
    return order, most[order]


class Wish:
    """The ``k`` best scores between two limits, ties to the smaller id; ``needed`` is what a further one must reach."""

    def __init__(self, low: float, high: float, k: int) -> None:
        self.low, self.high, self.k, self.needed = low, high, k, low
        self.scores, self.ids = np.empty(0), np.empty(0, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.needed = max(self.low, self.scores[-1])


def walk(anchors: list[tuple[int, int, list[tuple[float, float]]]], vectors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, labels: np.ndarray,
         same_label: bool, k: int) -> list[tuple[int, int, int, int]]:
    """(anchor, number of the wish, candidate, score) of the best candidates of one block.

    ``anchors`` have an id, a label and the limits of their wishes, and ``vectors`` are theirs.
    """
    found, lengths = [], np.linalg.norm(candidates, axis=1)
    for members in clusters(vectors):
        order, most = sorted_once(vectors[members], candidates, lengths)
        wishes = {m: [Wish(low, high, k) for low, high in anchors[m][2]] for m in members}
        reach = dict(zip(members, np.linalg.norm(vectors[members], axis=1), strict=True))
        walking = members
        for first in range(0, len(order), WALKED_AT_ONCE):
            # half a step allows for rounding, as scores are whole
            walking = [m for m in walking if reach[m] * most[first] + 0.5 >= min((w.needed for w in wishes[m]), default=np.inf)]
            if not walking:
                break
            some = order[first:first + WALKED_AT_ONCE]
            for m, scores in zip(walking, vectors[walking] @ candidates[some].T, strict=True):
                own, label, _ = anchors[m]
                fits = ((labels[some] == label) == same_label) & (ids[some] != own)
                for wish in wishes[m]:
                    wish.offer(scores[fits], ids[some][fits])
        found += [(anchors[m][0], number, int(i), int(s)) for m in members for number, wish in enumerate(wishes[m]) for i, s in zip(wish.ids, wish.scores, strict=True)]
    return found


def best_matches(vectors: DataFrame, n_blocks: int, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every wish of every anchor: anchor_id, wish, vec_id, score and rank from 1.

    ``anchors`` have vec_id, label, steps and ``wishes``, an array of (low, high) limits of the score.
    """
    n_groups = max(1, -(-anchors.count() // GROUP_ANCHORS))

    def look(block: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(group):
            candidates, own = (np.array(side["steps"].to_pylist(), dtype=np.float64) for side in (block, group))
            limits = [[(w["low"], w["high"]) for w in wishes] for wishes in group["wishes"].to_pylist()]
            asking = list(zip(group["vec_id"].to_pylist(), group["label"].to_pylist(), limits, strict=True))
            found = walk(asking, own, candidates, block["vec_id"].to_numpy(), block["label"].to_numpy(), same_label, k)
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table([pa.array(c, f) for c, f in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], FOUND.names)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one part of its own side, and with all parts of the other."""
        cut = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        return cut.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("block", "group")

    found = dealt(vectors, "block", n_blocks, "group", n_groups).cogroup(dealt(anchors, "group", n_groups, "block", n_blocks)).applyInArrow(look, FOUND)
    order = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, embedding and label. An anchor's positives are the rows of its label
    that score highest with it, itself left out. Negatives have another label and score at least
    ``percent`` of the positive and at most as much. Higher scores come first, ties go to
    the smaller vec_id. Repeated rows count once.
    """
    vectors, anchors = whole_vectors(vectors), whole_vectors(anchors)
    n_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    any_score = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = persisted(best_matches(vectors, n_blocks, anchors.withColumn("wishes", any_score), True, positives), "positives")
    # the lowest whole score that is high enough; with a negative positive_score it lies above that, and nothing fits
    low = F.ceil(F.col("score") * percent / F.lit(100).cast("decimal(3,0)"))
    wish = F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), low.cast("double").alias("low"), F.col("score").cast("double").alias("high"))
    wishes = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(wish)).alias("wishes"))
    asking = persisted(anchors.join(wishes, "vec_id"), "anchors")
    found = best_matches(vectors, n_blocks, asking, False, negatives)
    named = found.join(asking.select(F.col("vec_id").alias("anchor_id"), "wishes"), "anchor_id").withColumn("own", F.col("wishes")[F.col("wish")])
    return named.select("anchor_id", "own.positive_id", "rank", F.col("vec_id").alias("negative_id"), "own.positive_score", F.col("score").alias("negative_score"))
