"""License notices in texts, by phrase and by similarity to notice templates."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.columns import let
from muletrace.sources.sinks import new_work_path

#: Characters between words of lower-case text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices as projects print them, with the label of their license.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("lgpl", "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
)
#: Share of a notice's words that a line or window must hold.
MIN_CONTAINMENT = 0.9


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), GAP), lambda w: w != "")


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Where the phrases stand, as an array of ``at`` (number of the first word) and ``label``."""

    def places(phrase: str) -> Column:
        own = phrase.split()
        stands = lambda w, i: (w == own[-1]) & F.forall(
            F.array(*[F.get(words, i - back).eqNullSafe(F.lit(x)) for back, x in enumerate(reversed(own))]), lambda same: same
        )
        marked = F.transform(words, lambda w, i: F.when(stands(w, i), i - len(own) + 1))
        return F.transform(F.filter(marked, lambda i: i.isNotNull()), lambda i: F.struct(i.alias("at"), F.lit(phrases[phrase]).alias("label")))

    return F.concat(*map(places, phrases))


def scan_licenses(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License phrases of every text, and the notices that one of its blocks holds.

    Blocks are the lines and, for notices wrapped over several lines, overlapping
    windows of words.  Any run of twice the words of the longest notice lies
    within one window, so a notice may also have some other words between its own.

    The blocks are joined to the notices by an exact set-similarity join.  Words
    of the notices are ordered by their number of blocks in the whole corpus,
    rarest first.  A block that holds enough of a notice has one of the notice's
    first words (prefix), enough words at all (length) and enough words after the
    first common one (position); pairs that pass are compared in full.  Of notices
    with nearly the same words, a block has the one of which it holds the largest share, or the longest on ties.

    Returns ``id_col``, ``n_words``, ``places`` (phrases found, with the number of
    their first word), ``notices`` (labels) and ``containment`` (of the best notice, 0
    without one).  Null texts have no words.  Every row is judged by itself, whether its id is null or shared.
    """
    spark = docs.sparkSession
    plain = spark.createDataFrame([*enumerate(x[1] for x in notices)], "notice int, text string")
    printed = {r["notice"]: r["words"] for r in plain.select("notice", words_of(F.col("text")).alias("words")).collect()}
    wanted = {notice: [*dict.fromkeys(words)] for notice, words in printed.items()}
    longest = max(map(len, printed.values()))
    within = lambda a, b: len({*wanted[a]} & {*wanted[b]}) >= min_containment * len(wanted[a]) - 1e-9
    alike = {a: [b for b in wanted if a != b and (within(a, b) or within(b, a))] for a in wanted}
    known = F.array(*map(F.lit, sorted({w for words in wanted.values() for w in words})))

    text = F.coalesce(F.col(text_col), F.lit(""))
    last_words = "|".join(sorted({p.split()[-1] for p in PHRASES}))
    places = F.when(F.lower(text).rlike(last_words), let(words_of(text), lambda w: phrase_places(w, PHRASES)))

    def blocks(lines: Column) -> Column:
        starts = lambda words: F.sequence(F.lit(0), F.greatest(F.size(words) - 2 * longest, F.lit(0)), F.lit(longest))
        windows = let(F.flatten(lines), lambda words: F.transform(starts(words), lambda at: F.slice(words, at + 1, 3 * longest)))
        return F.transform(F.concat(lines, windows), lambda words: F.array_intersect(known, words))

    fewest = min(ceil(min_containment * len(words) - 1e-9) for words in wanted.values())
    path = new_work_path(spark, "license-blocks")
    docs.select(
        F.col(id_col),
        F.regexp_count(F.lower(text), F.lit(GAP.replace("[", "[^", 1))).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<at:int,label:string>>")).alias("places"),
        F.filter(let(F.transform(F.split(text, "\n"), words_of), blocks), lambda words: F.size(words) >= fewest).alias("blocks"),
    ).write.parquet(path)
    row = ["file_name", "row_index"]
    rows = spark.read.parquet(path)
    found = rows.select(*[f"_metadata.{c}" for c in row], F.posexplode("blocks").alias("block", "words"))
    counts = {r["word"]: r["blocks"] for r in found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("blocks")).collect()}
    order = sorted({w for words in wanted.values() for w in words}, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for notice, words in wanted.items():
        ranked, need = sorted(words, key=order.index), ceil(min_containment * len(words) - 1e-9)
        prefixes += [(notice, alike[notice], notices[notice][0], ranked, need, at, w) for at, w in enumerate(ranked[: len(ranked) - need + 1])]
    templates = spark.createDataFrame(
        prefixes, "notice int, alike array<int>, label string, wanted array<string>, need int, place int, word string"
    )

    ranked = F.array_intersect(F.array(*map(F.lit, order)), F.col("words"))
    placed = found.select(*row, "block", ranked.alias("words")).select(*row, "block", "words", F.posexplode("words").alias("at", "word"))
    rest = F.least(F.size("wanted") - F.col("place"), F.size("words") - F.col("at"))
    held = F.size(F.array_intersect("words", "wanted"))
    # The notices are a fixed list, whatever the size of the corpus.
    pairs = placed.join(F.broadcast(templates), "word").filter((F.size("words") >= F.col("need")) & (rest >= F.col("need")) & (held >= F.col("need")))
    held_notice = F.struct("notice", "alike", "label", (held / F.size("wanted")).alias("share"), F.size("wanted").alias("size"))
    in_block = pairs.groupBy(*row, "block").agg(F.collect_set(held_notice).alias("held"))
    better = lambda a, b: F.array_contains(b["alike"], a["notice"]) & (F.struct(a["share"], a["size"]) > F.struct(b["share"], b["size"]))
    own = F.filter("held", lambda n: ~F.exists("held", lambda other: better(other, n)))
    best = in_block.select(*row, F.explode(own).alias("n")).groupBy(*row).agg(
        F.array_sort(F.collect_set("n.label")).alias("notices"), F.max("n.share").alias("containment")
    )
    texts = rows.select(F.struct(id_col, "n_words", "places").alias("text"), *[f"_metadata.{c}" for c in row])
    return texts.join(best, row, "left").select(
        "text.*", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), F.coalesce("containment", F.lit(0.0)).alias("containment")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, so that texts under unwanted terms can be left out."""
    found = scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
    starts, named = F.transform("places", lambda p: p["at"].cast("long")), F.transform("places", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, "notices")).alias("labels"),
        F.col("containment").alias("score"),
    )
