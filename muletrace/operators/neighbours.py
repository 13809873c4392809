"""Exact k-nearest-neighbour join over feature vectors, distributed by pivot cells.

Every point is assigned to its nearest pivot (a Voronoi cell).  For a query
point q the distance to its k-th neighbour is at most
``min over cells c with more than k points of d(q, pivot_c) + reach_c``,
where ``reach_c`` is the (k+1)-th smallest distance of c's members to its
pivot: those k+1 members lie within that distance of q, and at least k of
them are not q.  A cell can only hold a neighbour if
``d(q, pivot_c) - radius_c`` (radius: the largest member distance) does not
exceed that bound, so q is sent to those cells only.  The result is exact: no candidate
is dropped, the pruning only skips cells that provably hold no neighbour.

Large cells are split into member blocks and the queries sent to them into
query blocks, so one crowded region of the feature space becomes many tasks
instead of one.  Inside a task the distances of a block pair are computed
with numpy and only the k best per query leave the task; no pair of points
is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from muletrace.sources.sinks import new_work_path, stage

NEIGHBOUR_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("nbr_id", StringType()),
        StructField("dist", DoubleType()),
    ]
)
# Relative slack on the pruning test, so rounding in the pivot distances never drops a true neighbour.
_SLACK = 1e-9


def vectors(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """``id`` (string) and ``vec`` (array of doubles, nulls as 0) from feature columns."""
    return df.select(
        F.col(id_col).cast("string").alias("id"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]).alias("vec"),
    )


def _pivot_count(n: int) -> int:
    # About sqrt(n)/4 cells: cells stay well filled while the pivot matrix
    # (cells x features, sent to every task) stays small.
    return max(1, min(n, 1024, int(math.sqrt(n) / 4) + 1))


def nearest_neighbours(points: DataFrame, k: int, block_rows: int = 20000, work: str | None = None) -> DataFrame:
    """The k nearest other points of every point: ``id, nbr_id, dist, rank``.

    ``points`` has ``id`` (unique) and ``vec`` (equal-length double arrays).
    Distances are Euclidean; ties are broken by neighbour id.  Points with
    fewer than k others get all of them.  ``block_rows`` bounds the points of
    one side of a task.
    """
    # The helpers live inside the job so the Python workers receive them with
    # the tasks and need no installed copy of this package.
    slack = _SLACK

    def _matrix(col: pd.Series) -> np.ndarray:
        return np.vstack(col.to_numpy()).astype(np.float64) if len(col) else np.zeros((0, 0))

    def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Exact distances of every point to every pivot, in row chunks of bounded memory."""
        out = np.empty((len(points), len(pivots)))
        step = max(1, 4_000_000 // max(1, pivots.size))
        for s in range(0, len(points), step):
            diff = points[s:s + step, None, :] - pivots[None, :, :]
            out[s:s + step] = np.sqrt((diff * diff).sum(axis=2))
        return out

    spark = points.sparkSession
    base = work or new_work_path(spark, "neighbours")
    pts = stage(points.select("id", "vec"), "knn_points", base + "/points")
    n = pts.count()
    if n == 0:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA).withColumn("rank", F.lit(0))

    # Pivots: the points with the smallest id hashes, a deterministic spread sample.
    p_count = _pivot_count(n)
    pivot_rows = pts.orderBy(F.xxhash64("id"), "id").limit(p_count).select("vec").collect()
    pivots = np.array([r["vec"] for r in pivot_rows], dtype=np.float64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = _pivot_distances(_matrix(b["vec"]), pivots)
            cell = d.argmin(axis=1)
            yield pd.DataFrame({"id": b["id"], "vec": b["vec"], "cell": cell.astype(np.int32),
                                "dpiv": d[np.arange(len(b)), cell]})

    cell_schema = StructType(
        [StructField("id", StringType()), StructField("vec", ArrayType(DoubleType())),
         StructField("cell", IntegerType()), StructField("dpiv", DoubleType())]
    )
    cells = stage(pts.mapInPandas(assign, cell_schema), "knn_cells", base + "/cells")
    stats = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("dpiv").alias("radius")).collect()
    size = np.zeros(len(pivots), dtype=np.int64)
    radius = np.zeros(len(pivots))
    for r in stats:
        size[r["cell"]] = r["n"]
        radius[r["cell"]] = r["radius"]
    member_blocks = np.maximum(1, np.ceil(size / block_rows)).astype(np.int64)
    full = size > k  # cells with k points besides any query
    # The (k+1)-th smallest pivot distance per cell: its k+1 members nearest the
    # pivot bound a query's k-th neighbour more tightly than the radius does.
    # The rank filter is planned as a per-cell limit applied before the shuffle.
    reach = radius.copy()
    near_pivot = (
        cells.select("cell", "dpiv", "id")
        .withColumn("r", F.row_number().over(Window.partitionBy("cell").orderBy("dpiv", "id")))
        .filter(F.col("r") <= k + 1)
        .groupBy("cell")
        .agg(F.count("*").alias("n"), F.max("dpiv").alias("reach"))
        .filter(F.col("n") == k + 1)
    )
    for r in near_pivot.collect():
        reach[r["cell"]] = r["reach"]

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = _pivot_distances(_matrix(b["vec"]), pivots)
            if full.any():
                bound = (d[:, full] + reach[full]).min(axis=1)
            else:
                bound = np.full(len(b), np.inf)
            lower = d - radius
            ok = (size > 0)[None, :] & (lower <= bound[:, None] * (1 + slack) + slack)
            q, c = np.nonzero(ok)
            yield pd.DataFrame({"id": b["id"].to_numpy()[q], "vec": b["vec"].to_numpy()[q],
                                "cell": c.astype(np.int32)})

    query_schema = StructType(
        [StructField("id", StringType()), StructField("vec", ArrayType(DoubleType())),
         StructField("cell", IntegerType())]
    )
    queries = stage(pts.mapInPandas(candidates, query_schema), "knn_queries", base + "/queries")
    sent = {r["cell"]: r["n"] for r in queries.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        [(int(c), int(member_blocks[c]), int(max(1, math.ceil(sent.get(c, 0) / block_rows))))
         for c in range(len(pivots)) if size[c] > 0],
        "cell int, mblocks long, qblocks long",
    )
    # The plan has one row per cell: at most 1024 rows, so it is broadcast.
    plan = F.broadcast(plan)

    members = (
        cells.join(plan, "cell")
        .withColumn("mblock", F.pmod(F.xxhash64("id"), F.col("mblocks")))
        .withColumn("qblock", F.explode(F.sequence(F.lit(0).cast("long"), F.col("qblocks") - 1)))
        .select("cell", "mblock", "qblock", "id", "vec")
    )
    probes = (
        queries.join(plan, "cell")
        .withColumn("qblock", F.pmod(F.xxhash64("id", F.lit(7)), F.col("qblocks")))
        .withColumn("mblock", F.explode(F.sequence(F.lit(0).cast("long"), F.col("mblocks") - 1)))
        .select("cell", "mblock", "qblock", "id", "vec")
    )

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "nbr_id": [], "dist": []})
        qv, mv = _matrix(left["vec"]), _matrix(right["vec"])
        qid, mid = left["id"].to_numpy(), right["id"].to_numpy()
        mnorm = (mv * mv).sum(axis=1)
        # Rank of each member id in string order, so ties on distance break by id in numpy.
        id_rank = np.unique(mid, return_inverse=True)[1].reshape(-1)
        take = min(k, len(mid))
        step = max(1, 4_000_000 // max(1, len(mid)))
        out_q, out_n, out_d = [], [], []
        for s in range(0, len(qid), step):
            qs = qv[s:s + step]
            rough = (qs * qs).sum(axis=1)[:, None] + mnorm[None, :] - 2.0 * qs @ mv.T
            rough[qid[s:s + step, None] == mid[None, :]] = np.inf
            # Keep every member within rounding of the k-th fast distance (all ties
            # included) plus a margin; the exact distances and ids then decide.
            kth = np.partition(rough, take - 1, axis=1)[:, take - 1]
            scale = (qs * qs).sum(axis=1) + mnorm.max()
            near = (rough <= (kth + 1e-9 * scale + 1e-12)[:, None]).sum(axis=1)
            wide = int(min(len(mid), max(take + 8, near.max())))
            idx = np.argpartition(rough, wide - 1, axis=1)[:, :wide] if wide < len(mid) else \
                np.tile(np.arange(len(mid)), (len(qs), 1))
            diff = qs[:, None, :] - mv[idx]
            exact = np.sqrt((diff * diff).sum(axis=2))
            exact[qid[s:s + step, None] == mid[idx]] = np.inf
            rows = np.repeat(np.arange(len(qs)), wide)
            flat = np.lexsort((id_rank[idx].ravel(), exact.ravel(), rows)).reshape(len(qs), wide)[:, :take].ravel()
            dist = exact.ravel()[flat]
            keep = np.isfinite(dist)
            out_q.append(qid[s:s + step][flat[keep] // wide])
            out_n.append(mid[idx.ravel()[flat[keep]]])
            out_d.append(dist[keep])
        return pd.DataFrame({"id": np.concatenate(out_q), "nbr_id": np.concatenate(out_n), "dist": np.concatenate(out_d)})

    found = (
        probes.groupBy("cell", "mblock", "qblock")
        .cogroup(members.groupBy("cell", "mblock", "qblock"))
        .applyInPandas(best, NEIGHBOUR_SCHEMA)
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("dist", "nbr_id")))
    return ranked.filter(F.col("rank") <= k).select("id", "nbr_id", "dist", F.col("rank").cast("int").alias("rank"))


def dense_index(df: DataFrame, name: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 without moving them to one partition.

    Row ids carry the partition number in their upper bits; per-partition
    counts (one row per partition) give each partition its offset.  ``df``
    should be read from storage so its partitioning is stable on recompute.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted((r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).count().withColumnRenamed("count", "n")
                    .collect())
    offsets, total = [], 0
    for p, cnt in counts:
        offsets.append((int(p), total))
        total += int(cnt)
    spark = df.sparkSession
    off = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], StructType(
        [StructField("_p", LongType()), StructField("_off", LongType())])))
    return (
        tagged.withColumn("_p", part)
        .join(off, "_p")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_p", "_off", "_mid")
    )
