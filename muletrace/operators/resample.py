"""Class rebalancing of training rows: SMOTE oversampling and Tomek-link removal.

Both work on the numeric model columns with Euclidean distance, and both rest
on the exact neighbour join in ``neighbours``: no candidate limit, no sample.

SMOTE adds minority rows until both classes have the same count.  Each
minority row with at least one minority neighbour is a seed; the seeds share
the needed count evenly (the first ``needed mod seeds`` seeds in a dense
numbering get one more).  A synthetic row lies at a uniform random gap on the
segment from its seed to one of the seed's k nearest minority neighbours,
both drawn from a hash of the seed and the row number, so a rerun (or a
recomputed task) makes the same rows.

A Tomek link is a pair of rows of opposite class that are each other's
nearest neighbour; both rows of every link are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.operators.neighbours import dense_index, nearest_neighbours, vectors
from muletrace.sources.sinks import new_work_path, stage

# Synthetic rows per generation task at most; a seed that must make more is split across tasks.
ROWS_PER_CHUNK = 100_000
_UNIT = float(1 << 53)


def _unit(*cols) -> F.Column:
    """A uniform number in [0, 1) from a hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def smote(rows: DataFrame, id_col: str, label: str, cols: list[str], k: int = 5, seed: int = 42,
          block_rows: int = 20000) -> DataFrame:
    """``rows`` plus synthetic minority rows, with ``is_synthetic``; classes end up equal in size.

    A minority of a single row has no neighbour to interpolate towards, so
    then ``rows`` come back unchanged (marked ``is_synthetic`` false).
    """
    spark = rows.sparkSession
    base = new_work_path(spark, "smote")
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    original = rows.select(id_col, label, *cols).withColumn("is_synthetic", F.lit(False))
    if len(counts) < 2:
        return original
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    needed = counts[majority] - counts[minority]
    if needed <= 0:
        return original

    pts = vectors(rows.filter(F.col(label) == minority), id_col, cols)
    pts = stage(pts, "smote_points", base + "/points")
    nbrs = nearest_neighbours(pts, k, block_rows=block_rows, work=base + "/knn")
    # Each seed carries its own vector and its (at most k) neighbour vectors, ordered by rank.
    nbr_vecs = (
        nbrs.join(pts.withColumnRenamed("id", "nbr_id").withColumnRenamed("vec", "nvec"), "nbr_id")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "nvec"))).alias("nb"))
    )
    seeds = stage(pts.join(nbr_vecs, "id"), "smote_seeds", base + "/seeds")
    m = seeds.count()
    if m == 0:
        return original
    seeds = dense_index(seeds, "idx")
    share, extra = divmod(needed, m)
    seeds = seeds.withColumn("reps", F.lit(share) + (F.col("idx") < F.lit(extra)).cast("long"))
    seeds = seeds.filter(F.col("reps") > 0)
    # Split large seeds into chunks of row numbers, spread the chunks, then expand each chunk.
    chunks = (
        seeds.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((F.col("reps") - 1) / ROWS_PER_CHUNK))))
        .repartition("id", "chunk")
        .withColumn("first", F.col("chunk") * ROWS_PER_CHUNK)
        .withColumn("last", F.least(F.col("reps"), F.col("first") + ROWS_PER_CHUNK) - 1)
        .withColumn("j", F.explode(F.sequence(F.col("first"), F.col("last"))))
    )
    pick = (F.pmod(F.xxhash64("id", "j", F.lit(seed)), F.size("nb")) + 1).cast("int")
    gap = _unit("id", "j", F.lit(seed + 1))
    synth = (
        chunks.withColumn("nvec", F.element_at("nb", pick).getField("nvec"))
        .withColumn("gap", gap)
        .withColumn("svec", F.zip_with("vec", "nvec", lambda a, b: a + F.col("gap") * (b - a)))
    )
    synthetic = synth.select(
        F.concat(F.lit("synthetic-"), F.col("id"), F.lit("-"), F.col("j").cast("string")).alias(id_col),
        F.lit(minority).cast(rows.schema[label].dataType).alias(label),
        *[F.col("svec")[i].alias(c) for i, c in enumerate(cols)],
        F.lit(True).alias("is_synthetic"),
    )
    return original.withColumn(id_col, F.col(id_col).cast("string")).unionByName(synthetic)


def tomek_links(rows: DataFrame, id_col: str, label: str, cols: list[str], block_rows: int = 20000) -> DataFrame:
    """Pairs ``id_a < id_b`` of opposite class that are each other's nearest neighbour."""
    spark = rows.sparkSession
    base = new_work_path(spark, "tomek")
    pts = vectors(rows, id_col, cols)
    nn = nearest_neighbours(pts, 1, block_rows=block_rows, work=base + "/knn").select("id", "nbr_id")
    labels = rows.select(F.col(id_col).cast("string").alias("id"), F.col(label).alias("lab"))
    back = nn.select(F.col("nbr_id").alias("id"), F.col("id").alias("nbr_id"))
    mutual = nn.join(back, ["id", "nbr_id"]).filter(F.col("id") < F.col("nbr_id"))
    return (
        mutual.join(labels, "id")
        .join(labels.select(F.col("id").alias("nbr_id"), F.col("lab").alias("nlab")), "nbr_id")
        .filter(F.col("lab") != F.col("nlab"))
        .select(F.col("id").alias("id_a"), F.col("nbr_id").alias("id_b"))
    )


def remove_tomek_links(rows: DataFrame, id_col: str, label: str, cols: list[str],
                       block_rows: int = 20000) -> DataFrame:
    """``rows`` without either row of any Tomek link."""
    links = tomek_links(rows, id_col, label, cols, block_rows)
    gone = links.select(F.col("id_a").alias("_id")).union(links.select(F.col("id_b").alias("_id")))
    return rows.join(gone, F.col(id_col).cast("string") == F.col("_id"), "left_anti")
