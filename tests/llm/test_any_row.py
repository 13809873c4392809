"""Corpus operators judge every row by itself: rows without an id, with a shared one, or with columns of any name."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from muletrace.llm import chat, host_rules, language, licenses, personal_data, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = " ".join(f"word{i}" for i in range(30))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], DOCS)


def test_licenses_belong_to_their_own_row(spark):
    rows = [(None, "plain words only"), (None, "Licensed under CC BY-NC 4.0"), (5, "plain words only"), (5, "Licensed under CC BY 4.0")]
    found = [(r["doc_id"] or 0, r["n_words"], r["notices"]) for r in licenses.scan_licenses(documents(spark, rows)).collect()]
    assert sorted(found) == [(0, 3, []), (0, 7, ["cc-by-nc"]), (5, 3, []), (5, 6, ["cc-by"])]


def test_longer_notice_wins(spark):
    # The usual headers, in made-up files.
    boost = (
        "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and "
        "accompanying documentation covered by\nthis license (the \"Software\") to use, reproduce, display, distribute,"
    )
    lgpl = (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation"
    )
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    texts = [boost, lgpl, mit, "\n".join([mit, *["code " * 9] * 30, boost])]
    found = licenses.scan_licenses(documents(spark, enumerate(texts))).collect()
    assert {r["doc_id"]: r["notices"] for r in found} == {0: ["boost"], 1: ["lgpl"], 2: ["mit"], 3: ["boost", "mit"]}


def test_conversation_without_an_id_is_formatted(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", None)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tree", F.lit("other"))
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(talks).collect()}
    assert found == {None: (2, 1), 1: (1, 0)}


def test_document_without_an_id_is_not_held_out(spark):
    docs = documents(spark, [(None, "x"), *((i, "x") for i in range(20))])
    assert {r[0] for r in docs.select(language.held_out()).distinct().collect()} == {True, False}


def test_groups_reach_through_texts_without_an_id(spark, monkeypatch):
    """Fingerprints 0, 7 and 63 are linked in a chain, and only a row without an id has the middle one."""
    monkeypatch.setattr(simhash, "fingerprint_udf", lambda _: lambda c: c.cast("long"))
    rows = [(9, "0"), (None, "7"), (4, "63"), (None, str(2**40 - 1)), (3, str(2**62 - 1))]
    found = simhash.near_duplicates(documents(spark, rows))
    groups = {r["fingerprint"]: r["component_id"] for r in found.collect()}
    assert groups == {0: 4, 7: 4, 63: 4, 2**40 - 1: None, 2**62 - 1: 3}


def hosts(spark, *groups):
    """Documents of hosts, given as (hosts, failing documents of each, good documents of each)."""
    rows = []
    for number, (count, failing, good) in enumerate(groups):
        for host in range(count):
            rows += [(len(rows) + i, "short" if i < failing else GOOD, None, f"{number}/{host}", 0) for i in range(failing + good)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize(
    ("groups", "kept"),
    [
        # Hosts of one document say nothing of the spread between hosts, so two bad texts do not condemn a third.
        ([(360, 0, 1), (40, 1, 0), (1, 2, 1)], 361),
        # Large hosts that are all good or all bad: the good text of a bad one goes.
        ([(20, 0, 50), (20, 49, 1)], 1000),
        ([(1, 30, 5)], 0),
    ],
)
def test_host_verdicts_follow_the_spread_between_hosts(spark, groups, kept):
    assert host_rules.judge_documents(hosts(spark, *groups)).filter("kept").count() == kept


def test_shrunken_rates_equal_a_plain_calculation(spark):
    table = [(10, 1), (200, 150), (3, 3), (40, 0), (1, 0), (77, 30)]
    found = host_rules.shrunken_rates(spark.createDataFrame(table, "documents long, failures long")).collect()
    total, failed = sum(n for n, _ in table), sum(f for _, f in table)
    mean = failed / total
    spread = sum(n * (f / n - mean) ** 2 for n, f in table) / (mean * (1 - mean))
    between = (spread - 5) / (total - sum(n * n for n, _ in table) / total - 5)
    worth = max(1, 1 / between - 1)
    assert {(r["documents"], round(r["rate"], 9)) for r in found} == {(n, round((f + mean * worth) / (n + worth), 9)) for n, f in table}


def test_field_finds_what_the_patterns_miss(spark, data_dir):
    """Held-out lines: the field adds nearly all personal data and hardly anything else, and keeps what the patterns found."""
    field = personal_data.learn(personal_data.labelled_runs(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))
    lines = [*personal_data.written_examples(1500, seed=77)]
    right = added = wanted = 0
    for (_, spans), (known, found) in zip(lines, personal_data.find_spans([text for text, _ in lines], field), strict=True):
        assert set(known) <= set(found)
        missed = {s for s in spans if not any(k.start < s.end and s.start < k.end for k in known)}
        more = set(found) - set(known)
        right, added, wanted = right + len(more & missed), added + len(more), wanted + len(missed)
    assert wanted > 400 and right > 0.95 * wanted and right > 0.95 * added


def test_long_words_and_far_neighbours_are_read_whole():
    plain, marked = ("x" * 100 + end for end in ("9", "9-9"))
    first, second = (personal_data.runs(word)[0].features for word in (plain, marked))
    assert (first != second).any()
    near, far = (personal_data.runs(f"phone{gap}5550188")[0].features for gap in (" ", " " * 500))
    assert (near == far).all()


def test_language_decides_what_stays_and_fills_gaps(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("lang is not null and n_chars > 300")
    unlabelled = docs.withColumns({"lang": F.when(F.col("doc_id") % 3 > 0, F.col("lang")), "row": F.lit(1), "found": F.lit("x")})
    given = {r["doc_id"]: r["lang"] for r in docs.collect()}
    kept = corpus_pipeline.with_language(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    named = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert named.keys() == given.keys() and sum(named[i] == given[i] for i in given) > 0.97 * len(given)
    german = {r["doc_id"] for r in corpus_pipeline.with_language(spark, unlabelled, "", accepted=("de",)).collect()}
    wanted = {i for i, lang in given.items() if lang == "de"}
    assert wanted and len(german ^ wanted) < 0.03 * len(given)


def test_stages_take_columns_of_any_name_and_empty_tables(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ("key", "rows", "row", "found", "repeated", "fingerprint", "spans", "ids", "item_id")
    rows = [(1, GOOD), (2, GOOD), (2, GOOD), (None, "word " * 60_000), (None, None), (3, ""), (None, GOOD.replace("w", "v"))]
    docs = documents(spark, rows).withColumns({name: F.lit("kept") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [*re.findall(r"(\w+) \w+", DOCS), *names]
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    kept = docs.collect()
    assert all(r[name] == "kept" for r in kept for name in names)
    assert sorted(len(r["text"]) for r in kept) == sorted(map(len, (GOOD, "word " * 60_000, GOOD)))
    assert corpus_pipeline.as_tokens(spark, docs, "").count() == 3
