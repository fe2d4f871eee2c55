"""Approximate nearest neighbours from stable random projections and a kd-tree.

Vectors get one more component, so that the largest inner product becomes the
smallest distance, and are projected to a few dimensions by a Gaussian matrix.
There a squared distance is the true one times a chi-square variable.  A
kd-tree cuts the projected space into cells.  A query first verifies its own
cell.  From the k-th best there, a chi-square test says how far in the projected
space a better vector can still be.  The search goes on to the cells within
that distance, verifies the vectors within it, and stops there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlake.session import checkpoint_dir

DIMENSIONS = 8
SURE = 0.98  # chance that a vector better than the k-th found lies within the distance searched
SAMPLE = 20_000  # projected vectors that the cells are fitted on
CELL_ROWS, MOST_CELLS = 8_000, 4_096
BLOCK_ROWS, BLOCK_QUERIES = 16_000, 5_000  # larger cells and query groups are split
_TILE = 256  # queries compared at a time


def chi_square_bound(chance: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with ``chance``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


@dataclass
class Cells:
    """Leaves of a balanced kd-tree over the projected space; ``low`` and ``high`` are their corners."""

    matrix: np.ndarray
    radius: float  # no vector is longer
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray, stored: bool = True) -> np.ndarray:
        """A stored vector is lifted to length ``radius``; a query keeps its own."""
        found = vectors @ self.matrix[:-1]
        if stored:
            rest = np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0)
            found += np.sqrt(rest)[:, None] * self.matrix[-1]
        return found

    def find(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.ones(len(points), np.int64), np.arange(len(points))
        while node.size and node[0] < len(self.axis):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to every cell."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def fit_cells(points: np.ndarray, cells: int, matrix: np.ndarray, radius: float) -> Cells:
    """Median cuts along the widest axis; ``cells`` is a power of two."""
    axis, cut = np.zeros(cells, np.int64), np.zeros(cells)
    low, high = np.full((2 * cells, DIMENSIONS), -np.inf), np.full((2 * cells, DIMENSIONS), np.inf)
    held = {1: points}
    for node in range(1, cells):
        own = held.pop(node)
        if len(own):
            axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
            cut[node] = np.median(own[:, axis[node]])
        right = own[:, axis[node]] > cut[node]
        for child, part in ((2 * node, own[~right]), (2 * node + 1, own[right])):
            held[child], low[child], high[child] = part, low[node], high[node]
        high[2 * node, axis[node]] = low[2 * node + 1, axis[node]] = cut[node]
    return Cells(matrix, radius, axis, cut, low[cells:], high[cells:])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _verify(cells: Cells, vectors: np.ndarray, queries: np.ndarray, reach: np.ndarray, floor: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query numbers, rows and inner products: the best ``k`` of a block for each query, if at least ``floor``.

    Only vectors within ``reach`` of a query in the projected space (squared) are verified for it."""
    points = cells.project(vectors)
    far = (points ** 2).sum(axis=1)[:, None]
    for at in range(0, len(queries), _TILE):
        asked = queries[at:at + _TILE]
        shadow = cells.project(asked, stored=False)
        near = far - 2 * points @ shadow.T + (shadow ** 2).sum(axis=1) <= reach[at:at + _TILE]
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            continue
        scores = np.where(near[rows], vectors[rows] @ asked.T, -np.inf)
        least = floor[at:at + _TILE]
        if len(rows) > k:
            least = np.maximum(least, np.partition(scores, len(rows) - k, axis=0)[len(rows) - k])
        row, query = np.nonzero((scores >= least) & (scores > -np.inf))
        yield query + at, rows[row], scores[row, query]


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each row whose id ``every`` divides:
    ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller id.

    Vectors that are null, zero or not finite take no part, nor do rows without
    id or with another number of components than most.  An id that repeats counts
    once, with its smallest vector.  Equal vectors are indexed as one.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    empty = "query_id long, rank int, vec_id long, score double"
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & usable(F.col("v"))).groupBy("id").agg(F.min("v").alias("v")).checkpoint())
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("radius"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("v") == usual["size"])
    # the query itself may be among the equal vectors, so one id more than k is kept
    alike = Window.partitionBy("v").orderBy("id")
    distinct = (rows.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
                .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint())
    count = distinct.count()
    matrix = np.random.default_rng(7).standard_normal((usual["size"] + 1, DIMENSIONS))
    sample = distinct.where(F.xxhash64(F.col("ids")[0]) / F.lit(2.0 ** 64) + 0.5 < SAMPLE / count).select("v").toPandas()
    start = Cells(matrix, usual["radius"], *[np.zeros(0)] * 4)
    sampled = start.project(_matrix(sample["v"])) if len(sample) else np.zeros((0, DIMENSIONS))
    leaves = min(MOST_CELLS, 1 << max(0, math.ceil(math.log2(count / CELL_ROWS))))
    cells = fit_cells(sampled, leaves, matrix, usual["radius"])
    shared, bound = spark.sparkContext.broadcast(cells), chi_square_bound(SURE)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        return pd.Series(shared.value.find(shared.value.project(_matrix(v))).astype(np.int32))

    placed = distinct.withColumn("cell", cell_of("v")).checkpoint()
    filled = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # a row per cell
    blocks = np.array([math.ceil(filled.get(i, 0) / BLOCK_ROWS) for i in range(leaves)])
    parts = F.array(*[F.lit(max(int(b), 1)) for b in blocks])
    stored = placed.select(F.struct("cell", F.pmod(F.xxhash64(F.col("ids")[0]), parts[F.col("cell")]).cast("int").alias("part"))
                           .alias("block"), "ids", "v")
    queries = rows.where(F.col("id") % every == 0).select("id", "v")

    def reach(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The k-th best of one block of a query's own cell, and how far, squared and projected, a better one can be."""
        queries, found = _matrix(asked["v"]), shared.value
        floor = np.full(len(asked), -np.inf)
        if len(block) > k and len(asked):
            every_row = np.full(len(asked), np.inf)
            for query, _, scores in _verify(found, _matrix(block["v"]), queries, every_row, floor, k + 1):
                least = np.full(len(asked), np.inf)
                np.minimum.at(least, query, scores)
                floor = np.where(np.isfinite(least), least, floor)
        apart = (queries ** 2).sum(axis=1) + found.radius ** 2 - 2 * floor
        return asked[["id", "v", "cell", "part"]].assign(
            reach=np.maximum(apart, 0) * bound, floor=floor - 1e-9 * np.abs(floor))  # sums may round otherwise next time

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        for batch in batches:
            asked, places, numbers, far = [], [], [], []
            for i, (v, cell, part, reach) in enumerate(zip(batch["v"], batch["cell"], batch["part"], batch["reach"])):
                near = np.flatnonzero(found.distances(found.project(np.asarray(v)[None], stored=False)[0]) <= reach)
                for place in {(cell, part), *[(c, p) for c in near.tolist() for p in range(blocks[c])]}:
                    asked.append(i)
                    places.append(place[0])
                    numbers.append(place[1])
                    far.append(np.inf if place == (cell, part) else reach)  # its own block is verified whole
            yield batch.iloc[asked].assign(cell=places, part=numbers, reach=far)

    def answer(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": asked["id"].to_numpy()[query], "ids": block["ids"].to_numpy()[row], "score": scores})
                 for query, row, scores in _verify(
                     shared.value, _matrix(block["v"]), _matrix(asked["v"]), asked["reach"].to_numpy(),
                     asked["floor"].to_numpy(), k + 1)] if len(block) and len(asked) else []
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "ids": [], "score": []})

    group = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(count / every / BLOCK_QUERIES)))).cast("int")
    groups = F.sequence(F.lit(0), F.lit(max(1, math.ceil(count / every / BLOCK_QUERIES)) - 1))
    spread = stored.select("block", F.explode(groups).alias("group"), "ids", "v")
    home = (queries.select("id", "v", cell_of("v").alias("cell"))
            .withColumn("part", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int"))
            .select("*", F.struct("cell", "part").alias("block"), group.alias("group")))
    key = ["block", "group"]
    reaches = spread.groupBy(*key).cogroup(home.groupBy(*key)).applyInPandas(
        reach, "id long, v array<double>, cell int, part int, reach double, floor double")
    visits = reaches.mapInPandas(visit, reaches.schema).select(
        "id", "v", "reach", "floor", F.struct("cell", "part").alias("block"), group.alias("group"))
    answers = spread.groupBy(*key).cogroup(visits.groupBy(*key)).applyInPandas(
        answer, "query_id long, ids array<long>, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
