"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.sources.sinks import new_work_path


def _written(edges: DataFrame, spread: int) -> tuple[DataFrame, tuple]:
    """Store the edges in the shared folder; also return a fingerprint of the edge set."""
    spark = edges.sparkSession
    path = new_work_path(spark, f"edges-{spread}")
    edges.write.parquet(path)
    out = spark.read.parquet(path)
    mark = F.xxhash64("hi", "lo")
    state = out.agg(F.count("*"), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(mark)).first()
    return out, tuple(state)


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    Alternates two local steps until the edges stop changing.  One links every
    node's larger neighbours to its smallest neighbour, the other does so with
    its smaller neighbours, so that each component shrinks to a star around its
    smallest node in a logarithmic number of passes.  Each pass is a grouped
    minimum and a join, and its edges are written to the shared folder, so no
    component meets in one task.  Self loops and edges with a null end are
    ignored.  Returns ``node`` and ``component``, one row per node.
    """
    hi, lo = F.greatest(source, target), F.least(source, target)
    linked = edges.filter(F.col(source).isNotNull() & F.col(target).isNotNull() & (F.col(source) != F.col(target)))
    current, state = _written(linked.select(hi.alias("hi"), lo.alias("lo")).distinct(), 0)
    spread = 0
    while state[0]:
        both = current.union(current.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = both.filter("near > node").join(least, "node").select(F.col("near").alias("hi"), F.col("least").alias("lo"))
        larger = larger.distinct()
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = larger.join(smallest, "hi").filter("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        stars = moved.union(smallest.select("hi", F.col("least").alias("lo"))).distinct()
        spread += 1
        current, after = _written(stars, spread)
        if after == state:
            break
        state = after
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
