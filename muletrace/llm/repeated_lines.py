"""Removal of lines, such as menus and notices, that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small
from muletrace.sources.sinks import new_work_path

#: The shortest line that is compared, in characters, and the documents that must hold it.
MIN_LENGTH, MIN_DOCUMENTS = 20, 3
#: Bits that each line sets in a filter, and the least and greatest size of a filter (128 MB).
MARKS, SMALLEST, LARGEST = 4, 2**16, 2**30
#: Bytes of a filter that are merged at a time.
SEGMENT = 2**13
#: Lines that make up more than this share of all suspected ones are handled without a shuffle.
COMMON_SHARE = 0.001


def line_digests(text: bytes, min_length: int) -> list[bytes]:
    """A 128-bit digest of each line, without white space at its ends and in lower case; empty for short lines.

    Only ASCII white space and letters count as such.
    """
    lines = [line.strip().lower() for line in text.split(b"\n")]
    long_enough = lambda line: len(line) >= min_length and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_length)
    return [xxhash.xxh3_128_digest(line) if long_enough(line) else b"" for line in lines]


class SeenLines:
    """Two Bloom filters: lines that were seen, and lines that were seen in a second document."""

    def __init__(self, bits: int):
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    @staticmethod
    def marks(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of every mark of the digests, which are pairs of 64-bit numbers."""
        at = (digests[:, :1] + digests[:, 1:] * np.arange(MARKS, dtype=np.uint64)) % np.uint64(bits)
        return (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7), dtype=np.uint64).astype(np.uint8)

    @staticmethod
    def holds(seen: np.ndarray, digests: np.ndarray) -> np.ndarray:
        byte, bit = SeenLines.marks(digests, len(seen) * 8)
        return (seen[byte] & bit != 0).all(axis=1)

    def add(self, digests: np.ndarray) -> None:
        """Add the lines of some documents, each once per document."""
        digests, counts = np.unique(digests, axis=0, return_counts=True)
        again = (counts > 1) | self.holds(self.once, digests)
        for seen, new in (self.twice, digests[again]), (self.once, digests):
            np.bitwise_or.at(seen, *self.marks(new, len(seen) * 8))


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def repeated_line_filter(texts: DataFrame, bits: int, min_length: int) -> np.ndarray:
    """A Bloom filter of all lines that at least two rows of ``texts`` hold.

    One task per core fills a pair of filters from its share of the texts.  A line
    was seen twice if one task did so or if two tasks saw it once; the filters are
    merged by that rule piece by piece.  Only the merged one, whose size is
    bounded, reaches the driver.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenLines(bits)
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = [set(line_digests(t or b"", min_length)) - {b""} for t in batch.column(0)[at : at + 256].to_pylist()]
                seen.add(_numbers([d for digests in found for d in digests]))
        once, twice = ([f[i : i + SEGMENT].tobytes() for i in range(0, len(f), SEGMENT)] for f in (seen.once, seen.twice))
        for at in range(0, len(once), 256):
            columns = [range(at, at + len(once[at : at + 256])), once[at : at + 256], twice[at : at + 256]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "once", "twice"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once = twice = np.zeros(SEGMENT, np.uint8)
        for seen, again in zip(parts["once"], parts["twice"], strict=True):
            seen, again = np.frombuffer(seen, np.uint8), np.frombuffer(again, np.uint8)
            once, twice = once | seen, twice | again | (once & seen)
        return pd.DataFrame({"segment": parts["segment"].iloc[:1], "twice": [twice.tobytes()]})

    cores = texts.sparkSession.sparkContext.defaultParallelism
    filled = texts.coalesce(cores).mapInArrow(fill, "segment long, once binary, twice binary")
    merged = filled.groupBy("segment").applyInPandas(merge, "segment long, twice binary").collect()
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged:
        whole[row["segment"] * SEGMENT :][:SEGMENT] = np.frombuffer(row["twice"], np.uint8)
    return whole


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep lines that several documents share only in the one with the largest id.

    Lines are compared in lower case and without white space at their ends, by
    128-bit digests.  Those of at least ``min_length`` characters that at least
    ``min_documents`` rows hold are dropped from all other documents.  Bloom filters
    find the lines that may occur in two documents, and only their digests are
    shuffled, counted exactly and matched with the document that keeps them.  On
    very large corpora the filters, whose size is bounded, let more lines through;
    the result is the same.

    Returns ``id_col``, ``n_lines`` (before dropping), ``n_dropped`` and ``text``,
    one row per input row.  A null or empty text is one empty line.  Rows without
    an id count as documents but keep a shared line only if no row that holds it has an
    id; rows that share the largest id all keep it.  Other columns are left out.
    ``docs`` is read several times, so it should be a stored table.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(SMALLEST, 1 << (size // 8).bit_length()), LARGEST)
    twice = spark.sparkContext.broadcast(repeated_line_filter(rows.select(F.col("text").cast("binary")), bits, min_length))

    @F.pandas_udf("array<binary>")
    def suspects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in small(batches):
            found = [list(set(line_digests(t or b"", min_length)) - {b""}) for t in texts]
            held = iter(SeenLines.holds(twice.value, _numbers([d for digests in found for d in digests])).tolist())
            yield pd.Series([[d for d in digests if next(held)] for digests in found], dtype=object)

    # Rows with the same id and text lose the same lines.  Short texts lose none, and get different marks.
    mark = F.when(F.length("text") >= min_length, F.xxhash64("text")).otherwise(F.monotonically_increasing_id())
    rows = rows.withColumn("mark", mark)
    path = new_work_path(spark, "suspected-lines")
    rows.select("id", "mark", F.explode(suspects(F.col("text").cast("binary"))).alias("line")).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    shared = found.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    shared.filter(F.col("documents") >= min_documents).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    # At most 1 / COMMON_SHARE lines are common, so they can be broadcast; any other line has few rows.
    common = F.col("documents") > COMMON_SHARE * found.count()
    hot, cold = F.broadcast(shared.filter(common)), shared.filter(~common)
    matched = found.join(hot, "line").unionByName(found.join(hot, "line", "left_anti").join(cold, "line"))
    lost = matched.filter(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id", "mark").agg(F.collect_set("line").alias("lines"))

    @F.pandas_udf("text string, n_dropped long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lines in batches:
            kept = []
            for text, drop in zip(texts, lines, strict=True):
                if drop is None:
                    kept.append((None, 0))
                    continue
                drop, all_lines = set(drop), text.split(b"\n")
                stay = [line for line, d in zip(all_lines, line_digests(text, min_length), strict=True) if d not in drop]
                kept.append((b"\n".join(stay).decode("utf-8", "replace"), len(all_lines) - len(stay)))
            yield pd.DataFrame(kept, columns=["text", "n_dropped"])

    lost = lost.select(F.col("id").alias("of"), F.col("mark").alias("at"), "lines")
    joined = rows.join(lost, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("at")), "left")
    changed = F.when(F.col("lines").isNotNull(), F.col("text").cast("binary"))
    cut = joined.select("id", F.coalesce("text", F.lit("")).alias("text"), without(changed, "lines").alias("kept"))
    return cut.select(
        F.col("id").alias(id_col),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        "kept.n_dropped",
        F.coalesce("kept.text", "text").alias("text"),
    )


def line_digest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document and how many it loses, with a digest of the text that stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
