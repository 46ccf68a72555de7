"""Hard negatives: rows of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANCHORS_PER_TREE = 1000
ROWS_PER_PART = 10_000
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles are not."""
    if np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < EXACT:
        return rows @ anchor
    return np.array([sum(int(x) * int(y) for x, y in zip(row, anchor, strict=True)) for row in rows], "int64")


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Anchors with their parents (-1 for the root) and distances, along a minimum spanning tree."""
    near = np.full(len(anchors), np.inf)
    parent = np.full(len(anchors), -1)
    left, tree, at = np.ones(len(anchors), bool), [], 0
    for _ in range(len(anchors)):
        tree.append((at, int(parent[at]), float(near[at])))
        left[at] = False
        distance = np.sqrt(((anchors - anchors[at]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(left, near, np.inf)))
    return tree


def walk(rows: np.ndarray, anchors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
         ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may matter to it and their scores.

    A score differs from that of the parent anchor by at most the distance of the two anchors
    times the length of the row. ``wanted`` gets an anchor with the least and the
    greatest possible score of every row, and says which rows to score. Their bounds
    become exact, which narrows those of the anchors below.
    """
    length = np.sqrt((rows ** 2).sum(axis=1)) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, distance in spanning_tree(anchors):
        if parent < 0:
            least, most = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
        else:
            least, most = bounds[parent][0] - distance * length, bounds[parent][1] + distance * length
        held = np.flatnonzero(wanted(anchor, least, most))
        found = scores(rows[held], anchors[anchor])
        least[held], most[held] = found - np.abs(found) * 1e-15, found + np.abs(found) * 1e-15
        bounds[anchor] = least, most
        yield anchor, held, found


def highest(values: np.ndarray, n: int) -> float:
    """The ``n``-th highest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def best_rows(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:n]


def usable_vectors(vectors: DataFrame, asked: Column, scale: int, id_col: str, vector_col: str,
                   label_col: str) -> DataFrame:
    """Rows that take part, with components as whole numbers."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
        F.transform(value, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asked"))


def mine_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score nearly as high.

    Anchors are the rows where ``asked`` holds. A score is the inner product with the anchor after
    every component was multiplied by ``scale`` and rounded down. An anchor's positives
    are its highest-scoring other rows of the same label. Its negatives for one of
    them are the highest-scoring rows of other labels, from ``least_percent`` of the positive's
    score up to that score. Ties go to the smaller id. Scores must fit 64 bits.

    Anchors are dealt over trees of about ``ANCHORS_PER_TREE`` and rows over parts of about
    ``ROWS_PER_PART``; every task walks one tree over one part, so neither a common label nor a repeated
    vector makes a large task.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows take no part whose
    id, label, vector or a component is null, or that hold a component that is not finite,
    or whose vector is of another length than most. Of rows with the same id the one with the smallest
    label, then vector, counts. An anchor without positives or negatives gives no row. An
    empty table gives an empty result; other columns are ignored.
    """
    usable = usable_vectors(vectors, asked, scale, id_col, vector_col, label_col)
    sizes = usable.groupBy(F.size("vector").alias("d")).agg(
        F.count("*").alias("rows"), F.count_if("asked").alias("asked")).orderBy(F.desc("rows"), "d").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    trees, parts = -(-sizes["asked"] // ANCHORS_PER_TREE) or 1, -(-sizes["rows"] // ROWS_PER_PART)
    usable = (usable.where(F.size("vector") == sizes["d"]).groupBy("vec_id")
              .agg(F.min(F.struct("label", "vector", "asked")).alias("row")).select("vec_id", "row.*"))
    tree = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")  # both sides of a cogroup need keys of one type
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    held = usable.select("vec_id", "label", "vector", every_tree.alias("tree"),
                         F.pmod(F.hash("vec_id"), F.lit(parts)).alias("part")).groupBy("tree", "part")
    anchors = usable.where("asked").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own"),
                                           F.col("vector").alias("anchor"), tree.alias("tree"))

    def near_positives(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, labels, own = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), asked["own"].to_numpy()
            anchor_ids = asked["anchor_id"].to_numpy()

            def wanted(anchor, least, most):
                same = (labels == own[anchor]) & (ids != anchor_ids[anchor])
                return same & (most >= highest(least[same], positives))

            for anchor, at, score in walk(np.stack(rows["vector"]), np.stack(asked["anchor"]), wanted):
                best = best_rows(score, ids[at], positives)
                found += [(anchor_ids[anchor], i, int(s)) for i, s in zip(ids[at[best]], score[best], strict=True)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def near_negatives(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, labels, own = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), asked["own"].to_numpy()
            limits = asked["positives"].tolist()

            def wanted(anchor, least, most):
                other, any_window = labels != own[anchor], np.zeros(len(ids), bool)
                for positive in limits[anchor]:
                    top = positive["positive_score"]
                    low = top * least_percent / 100
                    sure = other & (least >= low) & (most <= top)
                    any_window |= (least <= top) & (most >= max(low, highest(least[sure], negatives)))
                return other & any_window

            for anchor, at, score in walk(np.stack(rows["vector"]), np.stack(asked["anchor"]), wanted):
                for positive in limits[anchor]:
                    top = positive["positive_score"]
                    inside = np.flatnonzero((score <= top) & (100 * score >= least_percent * top))
                    best = inside[best_rows(score[inside], ids[at[inside]], negatives)]
                    found += [(asked["anchor_id"].iat[anchor], positive["positive_id"], i, top, int(s))
                              for i, s in zip(ids[at[best]], score[best], strict=True)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score",
                                            "negative_score"])

    def first(table: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    sent = anchors.select("*", every_part.alias("part")).groupBy("tree", "part")
    near = held.cogroup(sent).applyInPandas(near_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    sent = anchors.join(chosen, "anchor_id").select("*", every_part.alias("part")).groupBy("tree", "part")
    hard = held.cogroup(sent).applyInPandas(
        near_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
