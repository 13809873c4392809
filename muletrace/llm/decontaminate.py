"""Search for benchmark items inside training documents."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small

#: Words of a shingle, and the share of an item's shingles that a document must hold.
SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
#: Characters of item texts that are searched in one pass and shipped to every worker.
BLOCK_CHARS = 16_000_000
#: Items whose shingles a worker keeps at hand; those of others are made again when they are needed.
KEPT_ITEMS = 4_096
WORDS = re.compile(r"\w+")
FOUND = "array<struct<item:int, containment:double>>"


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` word hashes."""
    mixed = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingles_of(words: list[str], width: int) -> set[tuple[str, ...]]:
    """All runs of ``width`` words; a text with fewer words is one run."""
    return set(zip(*(words[i:] for i in range(min(width, len(words)))), strict=False))


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class ItemIndex:
    """MinHash signatures of short items, by which a long document finds those that it holds.

    Items are partitioned by size.  The signature of an item is its k smallest
    shingle hashes, where k is just over the share of shingles that may be
    missing from the partition's largest item.  A document that holds enough of
    an item therefore holds at least one hash of its signature, however long the
    document is, so the search misses nothing; signatures over whole documents
    would need thousands of hashes for that.  Candidates are verified on the
    shingles themselves.
    """

    def __init__(self, texts: list[str], min_containment: float, shingle_words: int):
        self.texts, self.least, self.shingle_words = texts, min_containment, shingle_words
        signed: dict[int, list[np.ndarray]] = defaultdict(list)
        owners: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in enumerate(texts):
            words = WORDS.findall(text.lower())
            width = min(shingle_words, len(words))
            if width:
                hashes = np.unique(shingle_hashes(word_hashes(words), width))
                largest = 1 << (len(hashes) - 1).bit_length()
                signed[width].append(hashes[: int((1 - min_containment) * largest + 1e-9) + 1])
                owners[width].append(np.full(len(signed[width][-1]), item, np.int32))
        # For each width, the signed hashes in order and the item of each.
        self.signed, self.sieves = {}, {}
        for width, parts in signed.items():
            hashes = np.concatenate(parts)
            order = np.argsort(hashes, kind="stable")
            self.signed[width] = hashes[order], np.concatenate(owners[width])[order]
            self.sieves[width] = np.zeros(1 << 20, bool)
            self.sieves[width][hashes >> np.uint64(44)] = True
        self.shingles = lru_cache(KEPT_ITEMS)(self._shingles)

    def _shingles(self, item: int) -> set[tuple[str, ...]]:
        return shingles_of(WORDS.findall(self.texts[item].lower()), self.shingle_words)

    def search(self, text: str) -> list[tuple[int, float]]:
        """The items that a text holds, with the share of their shingles found in it."""
        words = WORDS.findall(text.lower())
        hashes, found = word_hashes(words), []
        for width, (signed, items) in self.signed.items():
            runs = shingle_hashes(hashes, width)
            runs = np.unique(runs[self.sieves[width][runs >> np.uint64(44)]])
            first, last = np.searchsorted(signed, runs), np.searchsorted(signed, runs, side="right")
            candidates = {item for a, b in zip(first, last, strict=True) if a < b for item in items[a:b].tolist()}
            if candidates:
                own = shingles_of(words, width)
                for item in sorted(candidates):
                    wanted = self.shingles(item)
                    held = len(wanted & own)
                    if held >= self.least * len(wanted) - 1e-9:
                        found.append((item, held / len(wanted)))
        return found


_latest: dict[tuple, ItemIndex] = {}


def _index(shared, name: str, min_containment: float, shingle_words: int) -> ItemIndex:
    """This worker's index of a broadcast block of items; it outlives the task, and the next block replaces it."""
    key = name, min_containment, shingle_words
    if key not in _latest:
        _latest.clear()
        _latest[key] = ItemIndex(shared.value, min_containment, shingle_words)
    return _latest[key]


def searches(items: DataFrame, min_containment: float = MIN_CONTAINMENT, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"):
    """Column functions that find the items in a text, each with the item rows that it covers.

    Items are the stated queries.  They are fetched in blocks of about
    ``BLOCK_CHARS`` characters, each of which one function ships to the workers.
    """
    spark = items.sparkSession
    size = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_CHARS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == block).filter(F.col(text_col).isNotNull()).collect()
        yield rows, _search(spark.sparkContext.broadcast([r[text_col] for r in rows]), min_containment, shingle_words)


def _search(shared, min_containment: float, shingle_words: int):
    name = uuid.uuid4().hex

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _index(shared, name, min_containment, shingle_words)
        for texts in small(batches):
            yield pd.Series([[{"item": i, "containment": c} for i, c in index.search(t or "")] for t in texts], dtype=object)

    return search


def find_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Every item that a document holds: ``id_col``, ``item_col`` and ``containment``.

    Words are runs of letters and digits in lower case.  An item is held if at
    least ``min_containment`` of its distinct shingles of ``shingle_words`` words
    stand in the document; an item with fewer words is a single shingle.  Items
    and documents without words match nothing.  Repeated items and documents
    give a row each.
    """
    spark = docs.sparkSession
    parts = []
    for rows, search in searches(items.select(item_col, text_col), min_containment, shingle_words, text_col):
        names = spark.createDataFrame([(i, r[item_col]) for i, r in enumerate(rows)], f"item int, {item_col} {dict(items.dtypes)[item_col]}")
        hits = docs.select(id_col, F.inline(search(F.col(text_col))))
        parts.append(hits.join(names, "item").select(id_col, item_col, "containment"))
    return reduce(DataFrame.union, parts)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no item, with all their columns."""
    for _, search in searches(items.select(text_col), text_col=text_col):
        docs = docs.filter(F.size(search(F.col(text_col))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, so that test questions can be kept out of training."""
    return find_items(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
