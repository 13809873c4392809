"""Shards of equal size from a consistent-hash ring with bounded loads."""

from __future__ import annotations

from collections import Counter, deque
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muletrace.sources.sinks import new_work_path

#: Points of each shard on the ring.
VIRTUAL_NODES = 64
#: Rows that are numbered together within a stored file.
CHUNK_ROWS = 100_000


class Run(NamedTuple):
    """Consecutive keys of one arc that go to one shard, from slot ``slot`` on."""

    arc: int
    first: int
    last: int
    shard: int
    slot: int


def ring_arcs(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(start, shard) of each arc of the ring, clockwise from the smallest position.

    A shard owns the arcs that start at its virtual nodes.  Positions are unsigned 32-bit.
    """
    nodes = {xxhash.xxh32_intdigest(f"{s}/{v}"): s for s in reversed(range(shards)) for v in range(virtual_nodes)}
    return sorted(nodes.items())


def fill_shards(owners: list[int], keys: list[int], shards: int, slack: float) -> list[Run]:
    """Place the keys of every arc so that no shard exceeds its bound.

    ``owners`` and ``keys`` have the shard and the number of keys of each arc.
    Keys go to their arc's shard while it has room; the others continue
    clockwise to the next arc whose shard has room.  Without slack the bounds add
    up to the number of keys, so shards differ by one key at most.
    """
    total = sum(keys)
    own = Counter()
    for shard, count in zip(owners, keys, strict=True):
        own[shard] += count
    if slack:
        room = dict.fromkeys(range(shards), int(total * (1 + slack) / shards) + 1)
    else:
        fullest = sorted(range(shards), key=lambda s: (-own[s], s))
        room = {s: total // shards + (i < total % shards) for i, s in enumerate(fullest)}
    slots, runs, waiting = Counter(), [], deque()

    def place(arc: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            runs.append(Run(arc, first, first + taken - 1, shard, slots[shard]))
            slots[shard] += taken
            room[shard] -= taken
        return taken

    over = {}
    for arc, (shard, count) in enumerate(zip(owners, keys, strict=True)):
        taken = place(arc, 0, count, shard)
        if taken < count:
            over[arc] = taken, count - taken
    for arc in [*range(len(owners))] * 2:
        if arc in over:
            waiting.append((arc, *over.pop(arc)))
        while waiting and room[owners[arc]]:
            start, first, count = waiting.popleft()
            taken = place(start, first, count, owners[arc])
            if taken < count:
                waiting.appendleft((start, first + taken, count - taken))
    return runs


def shard_documents(
    docs: DataFrame, shards: int, slack: float = 0.0, id_col: str = "doc_id", text_col: str = "text", virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Shard and slot of every row, balanced by row count.

    A key's position on the ring is the hash of its id.  Only the number of keys
    per arc reaches the driver, which is bounded by the ring.  Keys are numbered
    within an arc by the place at which they were stored, in chunks, so an id
    that many rows share is spread like any other.  A null text has no bytes; null
    ids share a position.  Returns ``id_col``, ``size`` (UTF-8 bytes plus the 8
    of the id), ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps).
    """
    spark = docs.sparkSession
    arcs = ring_arcs(shards, virtual_nodes)
    starts = np.array([start for start, _ in arcs])

    @F.pandas_udf("int")
    def arc_of(positions: pd.Series) -> pd.Series:
        # Positions before the first node belong to the last arc, which wraps around.
        return pd.Series((np.searchsorted(starts, positions, side="right") - 1) % len(starts)).astype("int32")

    text = F.coalesce(F.col(text_col), F.lit(""))
    path = new_work_path(spark, "shard-keys")
    docs.select(
        F.col(id_col).alias("key"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        arc_of(F.xxhash64(id_col).bitwiseAND(F.lit(0xFFFFFFFF))).alias("arc"),
    ).write.parquet(path)
    chunk = ["file_name", "chunk", "arc"]
    stored = spark.read.parquet(path).select("*", "_metadata.file_name", "_metadata.row_index")
    stored = stored.withColumn("chunk", (F.col("row_index") / CHUNK_ROWS).cast("long"))
    counts = stored.groupBy(*chunk).agg(F.count("*").alias("rows"))
    by_arc = {r["arc"]: r["keys"] for r in counts.groupBy("arc").agg(F.sum("rows").alias("keys")).collect()}
    runs = fill_shards([s for _, s in arcs], [by_arc.get(a, 0) for a in range(len(arcs))], shards, slack)
    placed = spark.createDataFrame(runs or [Run(-1, 0, 0, 0, 0)], "arc int, first long, last long, shard int, slot long")

    earlier = Window.partitionBy("arc").orderBy("file_name", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows")
    number = F.row_number().over(Window.partitionBy(*chunk).orderBy("row_index")) - 1
    keys = stored.withColumn("number", number).join(offsets, chunk).withColumn("number", F.col("number") + F.col("before"))
    return (
        keys.join(F.broadcast(placed), "arc")
        .filter(F.col("number").between(F.col("first"), F.col("last")))
        .select(
            F.col("key").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot")
        )
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 24 training shards whose row counts differ by one at most."""
    placed = shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
