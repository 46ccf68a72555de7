"""Approximate nearest neighbours: inverted lists, scanned a few rotated dimensions at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.common import checkpointed

SAMPLE = 20_000
ROWS_PER_BLOCK = 20_000
DIMENSIONS_AT_ONCE = 16
DOUBT = 2.1  # standard errors by which a partial distance must miss before a candidate goes


@dataclass
class ListIndex:
    """Centres of the inverted lists, in rotated space, and how many of the nearest to probe."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def by_distance(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centres ** 2).sum(axis=1) - 2 * (vectors @ self.rotation) @ self.centres.T


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float, rounds: int = 12, seed: int = 7) -> ListIndex:
    """K-means centres, and the fewest probes that find ``recall`` of the sample's own neighbours."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))[0]
    turned = sample @ rotation
    centres = turned[random.choice(len(turned), min(lists, len(turned)), replace=False)]
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(axis=1) - 2 * turned @ centres.T, axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in turned.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    index = ListIndex(rotation, centres, len(centres))
    near = np.argmin(index.by_distance(sample), axis=1)
    asked = random.choice(len(sample), min(200, len(sample)), replace=False)
    far = (turned ** 2).sum(axis=1) - 2 * turned[asked] @ turned.T
    far[np.arange(len(asked)), asked] = np.inf
    found = np.argsort(far, axis=1)[:, :k]
    places = np.argsort(np.argsort(index.by_distance(sample[asked]), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(places, near[found], axis=1).ravel()) + 1
    index.probes = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
    return index


def scan_list(turned: np.ndarray, query: np.ndarray, limit: float) -> np.ndarray:
    """Rows of a list that may lie within squared distance ``limit`` of the query.

    After each block of dimensions a candidate is abandoned if its partial
    distance, scaled up to all dimensions, exceeds the limit by more than
    chance in a random rotation allows.
    """
    rows, total = np.arange(len(turned)), len(query)
    partial = np.zeros(len(turned))
    for start in range(0, total, DIMENSIONS_AT_ONCE):
        seen = min(start + DIMENSIONS_AT_ONCE, total)
        partial = partial + ((turned[rows, start:seen] - query[start:seen]) ** 2).sum(axis=1)
        allowed = limit * (seen / total * (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < total else 1 + 1e-9)
        keep = partial <= allowed
        rows, partial = rows[keep], partial[keep]
    return rows


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10, recall: float = 0.98,
                       sample: int = SAMPLE, rows_per_block: int = ROWS_PER_BLOCK,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance for each row where ``asked`` holds.

    The lists are fitted on at most ``sample`` vectors, drawn by a hash of their
    id, and the number of lists to probe is set there to reach ``recall``. Every
    vector is filed. Lists are gathered into blocks of about ``rows_per_block``
    vectors, and a list larger than that is split over several, so a vector
    repeated in a third of the table fills many blocks, not one. A query is
    sent once to each block that holds lists it probes.

    Returns ``query_id, rank, vec_id, score``, ties by smaller id; ``score`` is computed
    in double precision on the original vectors. Vectors that are null, zero, of
    another length than most, or hold null or non-finite parts take no part.
    A row is never its own neighbour, nor are others with its id. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    out = "query_id long, vec_id long, score double"
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"), asked.alias("asked")) \
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["d"])
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    index = fit_lists(np.stack(drawn["vector"]), int(np.ceil(np.sqrt(sizes["count"]))), k, recall)

    def file(batches):
        for rows in batches:
            if len(rows):
                near = np.argmin(index.by_distance(np.stack(rows["vector"])), axis=1)
                yield rows.assign(list=near.astype("int32"))

    filed = checkpointed(usable.mapInPandas(file, "vec_id long, vector array<double>, asked boolean, list int"))
    held = filed.groupBy("list").count().toPandas().sort_values("list")  # a row per list
    held["parts"] = -(-held["count"] // rows_per_block)
    load = held["count"].where(held["parts"] == 1, 0)
    small = (load.cumsum() - load) // rows_per_block
    split = held["parts"].where(held["parts"] > 1, 0)
    held["first"] = small.where(held["parts"] == 1, int(small.max()) + 1 + split.cumsum() - split)
    places = spark.createDataFrame(held[["list", "parts", "first"]].astype("int64"), "list int, parts long, first long")
    blocks = {int(r["list"]): range(int(r["first"]), int(r["first"] + r["parts"])) for _, r in held.iterrows()}
    counts = np.zeros(len(index.centres), "int64")
    counts[held["list"]] = held["count"]

    def ask(batches):
        for rows in batches:
            if not len(rows):
                continue
            order = np.argsort(index.by_distance(np.stack(rows["vector"])), axis=1)
            # always enough lists for k neighbours, if there are that many
            enough = (np.cumsum(counts[order], axis=1) <= 10 * k).sum(axis=1) + 1
            sent: list[tuple] = []
            for query, vector, lists, least in zip(rows["vec_id"], rows["vector"], order, enough, strict=True):
                by_block: dict[int, list[int]] = {}
                for number in lists[:max(index.probes, least)].tolist():
                    for block in blocks.get(number, ()):
                        by_block.setdefault(block, []).append(number)
                sent += [(block, query, vector, wanted) for block, wanted in by_block.items()]
            yield pd.DataFrame(sent, columns=["block", "query_id", "vector", "lists"])

    def scan(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(held) and len(queries):
            held = held.sort_values("list", kind="stable")
            original, ids = np.stack(held["vector"]), held["vec_id"].to_numpy()
            turned, number = original @ index.rotation, held["list"].to_numpy()
            for query, vector, lists in zip(queries["query_id"], queries["vector"], queries["lists"], strict=True):
                point = vector @ index.rotation
                best_ids, best = np.empty(0, "int64"), np.empty(0)
                for wanted in lists:
                    a, b = np.searchsorted(number, [wanted, wanted + 1])
                    rows = a + scan_list(turned[a:b], point, best[-1] if len(best) == k else np.inf)
                    rows = rows[ids[rows] != query]
                    best = np.append(best, ((original[rows] - vector) ** 2).sum(axis=1))
                    best_ids = np.append(best_ids, ids[rows])
                    order = np.lexsort((best_ids, best))[:k]
                    best, best_ids = best[order], best_ids[order]
                found += zip([query] * len(best), best_ids.tolist(), np.sqrt(best).tolist(), strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    placed = (filed.join(F.broadcast(places), "list")
              .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts"))
              .select("block", "list", "vec_id", "vector"))
    queries = filed.where("asked").select("vec_id", "vector").mapInPandas(
        ask, "block long, query_id long, vector array<double>, lists array<int>")
    near = placed.groupBy("block").cogroup(queries.groupBy("block")).applyInPandas(scan, out)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
