"""Groups of near-identical texts by the distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small
from muletrace.operators.components import connected_components
from muletrace.sources.sinks import new_work_path

BITS = 64
#: Fingerprints on which the search plan is fitted; the search itself covers all of them.
SAMPLE_ROWS = 2_000
#: Fingerprints of more than this share of all rows are handled without a shuffle.
COMMON_SHARE = 0.001
#: How often each of the 8 bits is set in each byte value, highest bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are cut at ASCII white space and A-Z are lower-cased.  A bit is set if
    it is set in over half of the hashes of the word shingles, repeats included.
    A text with fewer words is one shingle; a text without words gives zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], seed) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)], ">u8"
    )
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (seen @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(bits).view(">i8")[0])


def fingerprint_udf(shingle_words: int, seed: int = 42):
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in small(batches):
            yield pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return simhash


class Part(NamedTuple):
    """Some bits of the fingerprint and the distance up to which they are probed."""

    bits: list[int]
    radius: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """Every change of at most ``radius`` of the bits."""
        return [signed(sum(1 << b for b in some)) for r in range(self.radius + 1) for some in combinations(self.bits, r)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size that keep correlated bits together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    left, dealt = set(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        part = [min(left)]
        left.discard(part[0])
        while len(part) < size:
            part.append(max(left, key=lambda b: (alike[b, part].sum(), -b)))
            left.discard(part[-1])
        dealt.append(sorted(part))
    return dealt


def close_shares(bits: np.ndarray, part: list[int], most: int) -> list[float]:
    """The estimated share of fingerprint pairs that differ in at most 0, 1, ... ``most`` bits of a part.

    The larger of two estimates: pairs counted in the sample, and the chance if
    the bits were independent, which also covers shares too small for the sample.
    """
    rate = bits[:, part].mean(axis=0)
    chance = np.array([1.0])
    for differ in 2 * rate * (1 - rate):
        chance = np.append(chance * (1 - differ), 0) + np.append(0, chance * differ)
    own = bits[:, part].astype(np.float32)
    ones = own.sum(axis=1)
    apart = (ones[:, None] + ones[None, :] - 2 * own @ own.T)[np.triu_indices(len(own), 1)].round()
    counted = [np.count_nonzero(apart <= r) / max(len(apart), 1) for r in range(most + 1)]
    return [max(a, b) for a, b in zip(np.cumsum(chance).tolist(), counted, strict=False)]


def search_plan(bits: np.ndarray, rows: int, distance: int) -> list[Part]:
    """Parts and radii with the fewest estimated probes and candidates that still find every close pair.

    Two fingerprints that differ in at most ``distance`` bits are within the
    radius in some part if the radii, each plus one, add up to ``distance`` plus
    one.  Dynamic programming deals out that sum; a part may get none and is
    then left out.  ``bits`` is a sample of fingerprints, ``rows`` their full number.
    """
    best = None
    for count in range(2, distance + 2) if distance else [1]:
        plans = {0: (0.0, [])}
        for part in correlated_parts(bits, count):
            shares = close_shares(bits, part, distance)
            cost = [0.0] + [
                rows * sum(comb(len(part), i) for i in range(r + 1)) + rows**2 / 2 * shares[r] for r in range(distance + 1)
            ]
            longer: dict[int, tuple[float, list[Part]]] = {}
            for used, (so_far, chosen) in plans.items():
                for more in range(distance + 2 - used):
                    new = so_far + cost[more], chosen + ([Part(part, more - 1)] if more else [])
                    if used + more not in longer or new[0] < longer[used + more][0]:
                        longer[used + more] = new
            plans = longer
        if best is None or plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return best[1]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct fingerprints in ``print``.  Each part of the plan joins the fingerprints, with up to its
    radius of bits changed, to those that have exactly these bits; the full
    distance is then checked inside the join.  Returns the fingerprints ``src`` and
    ``dst``; pairs may repeat.
    """
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE_ROWS).select("print").toPandas()["print"].to_numpy("int64")
    if len(sample) < 2:
        return prints.select(F.col("print").alias("src"), F.col("print").alias("dst")).limit(0)
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float64)
    plan = search_plan(bits, prints.count(), distance)
    own = [F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(p.mask)).alias("key")) for i, p in enumerate(plan)]
    near = [
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(flip)).alias("key"))
        for i, p in enumerate(plan)
        for flip in p.flips()
    ]
    index = prints.select(F.inline(F.array(*own)), F.col("print").alias("dst"))
    probes = prints.select(F.inline(F.array(*near)), F.col("print").alias("src"))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return probes.join(index, ["part", "key"]).filter((F.col("src") < F.col("dst")) & (apart <= distance)).select("src", "dst")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every text.

    Texts are linked when their fingerprints differ in at most ``distance`` bits;
    a group is what links reach, directly or in chains, and is named by its
    smallest id; texts without an id link others like any text, and a group without any id has
    a null name.  Equal fingerprints are searched once, so large groups of copies
    cost no more than single texts.  Null and empty texts all have fingerprint
    zero.  Returns ``id_col``, ``fingerprint`` (a long) and ``component_id``, one row
    per input row.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "fingerprints")
    docs.select(F.col(id_col), fingerprint_udf(shingle_words)(F.col(text_col)).alias("fingerprint")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("first"), F.count("*").alias("copies")).write.parquet(f"{path}/distinct")
    prints = spark.read.parquet(f"{path}/distinct")
    groups = connected_components(close_pairs(prints, distance)).join(prints, F.col("node") == F.col("print"))
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = groups.join(names, "component").select("node", F.struct("component_id").alias("of"))
    group = F.coalesce("of", F.struct(F.col("first").alias("component_id")))["component_id"]
    prints.join(linked, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("fingerprint"), group.alias("component_id"), "copies"
    ).write.parquet(f"{path}/named")
    named = spark.read.parquet(f"{path}/named")
    # At most 1 / COMMON_SHARE fingerprints are common, so they can be broadcast; any other one has few rows.
    common = F.col("copies") > COMMON_SHARE * rows.count()
    hot, cold = F.broadcast(named.filter(common)), named.filter(~common)
    matched = rows.join(hot, "fingerprint").unionByName(rows.join(hot, "fingerprint", "left_anti").join(cold, "fingerprint"))
    return matched.select(id_col, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, so that training sees each text once."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
