"""Hard negatives by the threshold algorithm over sorted dimensions.

An anchor's best rows are found without scoring every row: each dimension has a list of
the rows sorted by their component, read from the top where the anchor's component is
positive and from the bottom where it is negative.  Rows met for the first time are
scored exactly, in integers.  No row that is still unseen can score more than the sum over the
values last read, so a search ends once that threshold lies strictly below what it needs.

All anchors meet all rows, in blocks: a task holds one block of rows with its sorted
lists and one block of anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.staging import staged


POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = 50, 95  # a negative's score in percent of the positive's
SCALE = 256
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
FIRST_DEPTH = 64


class SortedDimensions:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], wanted: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, both ends included, its ``wanted`` first rows as (score, id).

        Higher scores come first, ties by smaller id.  Only ``allowed`` rows count.
        """
        rows, depth = len(self.ids), 0
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        falling, rising = used[anchor[used] >= 0], used[anchor[used] < 0]
        seen = np.zeros(rows, dtype=bool)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        while depth < rows:
            end = min(rows, max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(rows, dtype=bool)
            met[self.order[rows - end:rows - depth, falling]] = True
            met[self.order[depth:end, rising]] = True
            met &= ~seen
            seen |= met
            new = np.flatnonzero(met & allowed)
            scores = self.vectors[new] @ anchor
            threshold = anchor[falling] @ self.values[rows - end, falling] + anchor[rising] @ self.values[end - 1, rising]
            depth, done = end, True
            for at, (low, high) in enumerate(windows):
                least = max(low, found[at][-1][0]) if len(found[at]) == wanted else low
                inside = (scores >= least) & (scores <= high)
                if inside.any():
                    found[at] = self._first(found[at], scores[inside], self.ids[new[inside]], wanted)
                enough = len(found[at]) == wanted and threshold < found[at][-1][0]
                done &= enough or threshold < low
            if done:
                break
        return found

    @staticmethod
    def _first(found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        if len(scores) > wanted:
            kept = scores >= np.partition(scores, -wanted)[-wanted]
            scores, ids = scores[kept], ids[kept]
        first = np.lexsort((ids, -scores))[:wanted]
        both = found + [(int(s), int(i)) for s, i in zip(scores[first], ids[first], strict=True)]
        return sorted(both, key=lambda pair: (-pair[0], pair[1]))[:wanted]


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of integers as rows of ``size`` columns, short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _blocks(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = [pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (rows, anchors)]
    size = max(1, *sizes)
    return (rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), size),
            _matrix(anchors.column("vector"), size))


POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = f"{POSITIVE}, negative_id long, negative_score long"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})


def _positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of the block with each anchor's own label."""
    if not (len(rows) and len(anchors)):
        return _table([], POSITIVE)
    ids, labels, vectors, wanted = _blocks(rows, anchors)
    anchor_ids, anchor_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    out = []
    for label in np.unique(anchor_labels):
        alike = np.flatnonzero(labels == label)
        if not len(alike):
            continue
        lists = SortedDimensions(ids[alike], vectors[alike])
        for at in np.flatnonzero(anchor_labels == label):
            (best,) = lists.best(wanted[at], lists.ids != anchor_ids[at], [(-np.inf, np.inf)], POSITIVES)
            out += [(int(anchor_ids[at]), other, score) for score, other in best]
    return _table(out, POSITIVE)


def _negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The block's best rows of other labels for each anchor and positive."""
    if not (len(rows) and len(anchors)):
        return _table([], NEGATIVE)
    ids, labels, vectors, wanted = _blocks(rows, anchors)
    lists, out = SortedDimensions(ids, vectors), []
    for at, (anchor_id, label, positives) in enumerate(zip(*(
            anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")), strict=True)):
        windows = [(-(-LOWEST * p["positive_score"] // 100), HIGHEST * p["positive_score"] // 100) for p in positives]
        for positive, best in zip(positives, lists.best(wanted[at], labels != label, windows, NEGATIVES), strict=True):
            out += [(anchor_id, positive["positive_id"], positive["positive_score"], other, score) for score, other in best]
    return _table(out, NEGATIVE)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``vector``: each component times 256, rounded down.

    Rows with a null label or vector, or with a null or non-finite component, are left
    out.  A vec_id that occurs more than once keeps its least (label, vector).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _search(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, find, schema: str) -> DataFrame:
    """``find`` run on each block of rows with each block of anchors."""
    n_blocks, n_groups = -(-n_rows // BLOCK_ROWS), -(-n_anchors // BLOCK_ANCHORS)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(n_own, 1)))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n_other, 1) - 1).cast("long"))))

    left = dealt(rows, "block", n_blocks, "group", n_groups).groupBy("block", "group")
    right = dealt(anchors, "group", n_groups, "block", n_blocks).groupBy("block", "group")
    return left.cogroup(right).applyInArrow(find, schema)


def _ranked(df: DataFrame, keys: list[str], score: str, other: str, wanted: int) -> DataFrame:
    """The first ``wanted`` rows of each key over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that score close to, but below, an anchor's positives.

    Reads vec_id, label and embedding.  Scores are inner products of integer vectors (see
    ``integer_vectors``) and must fit 64 bits; a shorter vector counts as filled up with
    zeros.  An anchor's positives are the 5 best other rows of its label.  For each of them,
    the 3 best rows of other labels with 50 to 95 percent of its score are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Equal
    scores go by smaller vec_id.  No anchors give no rows.
    """
    rows = staged(integer_vectors(vectors), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    positives = _ranked(_search(rows, anchors, n_rows, n_anchors, _positives, POSITIVE),
                        ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    # At most five entries each.
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = staged(anchors.join(listed, "vec_id"), "anchors")
    return _ranked(_search(rows, anchors, n_rows, n_anchors, _negatives, NEGATIVE),
                   ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
