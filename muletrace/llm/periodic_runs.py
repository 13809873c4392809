"""Stretches of a text in which a group of words repeats over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.llm.batches import small

#: The fewest words of a run, and how often its period must fit into it.
MIN_WORDS, MIN_REPEATS = 6, 4


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, ordered by start and period.

    ``words`` has equal numbers for equal words.  A run repeats its period at
    least four times, is at least six words long, and no neighbouring word continues it.

    The factors of length 1, 2, 4 and so on get names, each from the names of
    its two halves; a factor that occurs once is dropped with all longer ones
    that start there.  Where the next occurrences of neighbouring factors lie the
    same distance ahead, not more than the factor's length, that distance is the smallest
    period of a run, and the neighbours span the run as far as it extends.  Every
    period is looked for at one length only, the first power of two that is
    not below it, so no run is found twice.
    """
    found, length = [np.empty((0, 3), np.int64)], 1
    names, places = words, np.arange(len(words))
    named = np.full(len(words), -1)
    while len(places):
        order = np.argsort(names, kind="stable")
        names, places = names[order], places[order]
        same, step = names[1:] == names[:-1], places[1:] - places[:-1]

        near = same & (step > length // 2) & (step <= length)
        by_place = np.argsort(places[:-1][near])
        first, period = places[:-1][near][by_place], step[near][by_place]
        if len(first):
            cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0)) + 1
            start, last = np.append(0, cut), np.append(cut, len(first)) - 1
            size = first[last] - first[start] + period[start] + length
            long_enough = size >= np.maximum(MIN_WORDS, MIN_REPEATS * period[start])
            found.append(np.column_stack([first[start], size, period[start]])[long_enough])

        repeated = np.append(same, False) | np.append(False, same)
        named[:] = -1
        named[places[repeated]] = np.append(0, np.cumsum(~same))[repeated]
        places = np.flatnonzero(named[: max(0, len(named) - length)] >= 0)
        places = places[named[places + length] >= 0]
        names = named[places] * len(named) + named[places + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes]) -> pd.DataFrame:
    """Runs of several texts, found together, and each text with one copy of every repeated group.

    Words of different texts get different numbers, so no run crosses from one text into the next.
    """
    words = [text.split() for text in texts]  # of bytes, this cuts at ASCII white space only
    numbers, used = [], 0
    for found in words:
        number = defaultdict(count(used).__next__)
        numbers += map(number.__getitem__, found)
        used += len(number)
    runs = find_runs(np.array(numbers, np.int64))

    ends = np.cumsum([len(w) for w in words])
    copies = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(copies, runs[:, 0] + runs[:, 2], 1)
    np.add.at(copies, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(copies) == 0
    cuts = np.searchsorted(runs[:, 0], ends).tolist()
    rows, done = [], 0
    for found, end, cut in zip(words, ends.tolist(), cuts, strict=True):
        first = end - len(found)
        own = runs[done:cut]
        text = b" ".join(compress(found, kept[first:end].tolist()) if len(own) else found)
        rows.append((own[:, 0] - first, own[:, 1], own[:, 2], text.decode("utf-8", "replace")))
        done = cut
    return pd.DataFrame(rows, columns=["start", "length", "period", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and shorten each to its first period.

    Words are what ASCII white space separates.  Returns ``id_col``, ``runs`` (start
    in words from 0, length and period, ordered by start and period) and ``text``:
    the words that no run repeats, joined by one space.  One row per input row.
    A null or empty text has no runs and becomes an empty text; other columns are left out.
    """

    @F.pandas_udf("start array<bigint>, length array<bigint>, period array<bigint>, text string")
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in small(batches):
            yield runs_of_texts([t or b"" for t in texts])

    rows = docs.select(F.col(id_col), runs(F.col(text_col).cast("binary")).alias("found"))
    return rows.select(id_col, F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), F.col("found.text").alias("text"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, the one that repeats most often, and digests to compare versions by."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    rows = collapse_runs(docs).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), more))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
