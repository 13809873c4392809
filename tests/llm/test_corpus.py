"""Corpus operators against brute force, tokenizer libraries and round trips, odd rows included."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from muletrace.llm import (
    bpe, chat, decontaminate, host_rules, language, licenses, personal_data, shards, simhash, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts: null, empty, blank, long, repeated, and with marks of other formats.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "Ünïcode ΣΑΣ 日本語 ▁ x  y", "<|endoftext|> </s> [INST] a", "z" * 5000,
    "a b c d e f g h " * 40, "MIT License; the apache license\nMIT License", "same text here", "same text here", "1 2 3 !!! ###",
]


def docs_of(spark, texts, first=0):
    """Documents that also have columns named like the operators' own results."""
    rows = [(first + i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    clash = {c: F.lit("other") for c in ("shard", "size", "fingerprint", "ids", "host", "words", "found", "rows", "item")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(clash)


@pytest.fixture(scope="module")
def odd(spark):
    return docs_of(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return docs_of(spark, ["x"]).limit(0)


def test_operators_take_odd_and_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "same text here"), (2, None), (3, "")], "item_id long, text string")
    model = language.learn(odd)
    operators = {
        "languages": lambda d: d.select("doc_id", language.predictor(spark, model)("text")),
        "shards": lambda d: shards.shard_documents(d, 4),
        "hosts": host_rules.judge_documents,
        "licenses": licenses.scan_licenses,
        "tokens": bpe.encode_documents,
        "personal data": personal_data.find_personal_data,
        "counts": token_counts.count_tokens,
        "groups": simhash.near_duplicates,
    }
    for name, operator in operators.items():
        assert operator(odd).count() == len(ODD_TEXTS), name
        assert operator(empty).count() == 0, name
    held = decontaminate.find_items(odd, items)
    assert {(r.doc_id, r.item_id) for r in held.collect()} == {(10, 1), (11, 1)}
    assert decontaminate.find_items(empty, items).count() == decontaminate.find_items(odd, items.limit(0)).count() == 0


def test_token_ids_and_text_equal_the_library(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in bpe.encode_documents(odd).collect():
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_cut_like_in_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as fh:
        codec = bpe.WordCodec(fh.read())
    texts = [f"a{chr(c)}b1{chr(c)}2" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(texts), 50_000):
        part = texts[at : at + 50_000]
        known = library.encode_batch(part, add_special_tokens=False)
        assert [t for t, k in zip(part, known, strict=True) if np.frombuffer(codec.encode(t), "<u4").tolist() != k.ids] == []


def test_benchmark_search_equals_comparing_all_pairs(spark):
    pick = random.Random(8)
    word = lambda: f"w{pick.randrange(300)}"
    items = [[word() for _ in range(pick.choice([1, 3, 5, 8, 30, 90]))] for _ in range(60)] + [[]]
    texts = []
    for _ in range(150):
        item = [w if pick.random() > 0.02 else "changed" for w in pick.choice(items)]
        texts.append(" ".join([word() for _ in range(pick.randrange(200))] + item + [word() for _ in range(pick.randrange(50))]))
    runs = lambda words, width: {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    wanted = {}
    for number, text in enumerate(texts):
        for item, words in enumerate(items):
            if own := runs(words, min(5, len(words))) if words else None:
                share = len(own & runs(text.split(), min(5, len(words)))) / len(own)
                if share >= 0.8 - 1e-9:
                    wanted[number, item] = pytest.approx(share)
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_items(docs_of(spark, texts), table).collect()}
    assert found == wanted and len(found) > 150


def test_token_counts_equal_the_library_in_any_chunks():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as fh:
        counter = token_counts.TokenCounter(fh.read())
    pick = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(pick.choices("ab  \n▁.,thein\r();é", k=pick.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        assert counter.count(text) == counter.count(text, 7) == len(library.encode(text)), text


def test_formatted_conversations_read_back():
    pick = random.Random(2)
    parts = ["<", "|", ">", "\\", "/s>", "s>", "[INST]", "[", "a", "\n", "</s>", "<|"]
    text = lambda: "".join(pick.choices(parts, k=pick.randint(0, 8)))
    for _ in range(5000):
        turns = [(text(), text()), ("assistant", text())]
        formatted, learned = chat.format_turns(turns)
        assert chat.read_turns(formatted) == turns
        assert [chat.unescape(formatted[a:b]) for a, b in learned][-1] == turns[-1][1]


def test_reply_trees_give_ranked_branches(spark):
    # Made-up threads: one with three branches, one ring, one reply to a missing message.
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 3.0), (1, 3, 1, "assistant", "bad", 1.0), (1, 4, 2, "user", None, None),
        (1, 5, 4, "assistant", "end", 9.0), (1, 6, 2, "user", "bye", 0.5),
        (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (2, 3, 2, "user", "z", 0.0), (3, 7, 99, "user", "alone", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    found = {(r.tree, r.branch): [t for _, t in chat.read_turns(r.formatted)] for r in chat.format_trees(messages).collect()}
    assert found == {(1, 1): ["q", "good", "", "end"], (1, 2): ["q", "good", "bye"], (1, 3): ["q", "bad"], (3, 1): ["alone"]}
    assert chat.format_trees(messages, branches=1).count() == 2
    assert chat.format_trees(messages.limit(0)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.learn_from_documents(docs)
    sample = {r.lang: r.text for r in docs.filter("n_chars between 1500 and 4000").select("lang", "text").collect()}
    (shares,) = language.mixtures([sample["en"][:1500] + sample["de"][:1500]], model)
    assert {model.languages[i] for i in np.flatnonzero(shares > 0.2)} == {"en", "de"}
    (shares,) = language.mixtures(["".join(t[:1500] for t in sample.values())], model)
    assert len(sample) == len(model.languages) > 3 and (shares > 0.1).all()


def test_ring_balances_and_moves_few_keys(spark):
    docs = docs_of(spark, ["t"] * 3000).withColumn("doc_id", F.when(F.col("doc_id") < 1000, 7).otherwise(F.col("doc_id")))
    placed = shards.shard_documents(docs, 7).toPandas()
    sizes = placed.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert len(placed) == 3000 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    before, after = (shards.shard_documents(docs, n, slack=0.1).filter("doc_id <> 7").toPandas().set_index("doc_id")["shard"] for n in (7, 8))
    assert (before != after.reindex(before.index)).mean() < 0.5


def test_quality_measures_equal_brute_force(spark, odd):
    pick = random.Random(4)
    texts = [" ".join(pick.choices("ab", k=pick.randint(1, 90))) + "\n#" * pick.randint(0, 3) for _ in range(200)]
    for table, source in ((odd, ODD_TEXTS), (docs_of(spark, texts), texts)):
        for r in host_rules.judge_documents(table).collect():
            text = source[r.doc_id] or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
            seen = Counter(windows)
            repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
            lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))


def test_bad_host_loses_its_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 or i >= 100 else "short", None, "bad" if i < 100 else f"h{i % 5}", 0) for i in range(600)]
    rows.append((600, good, None, None, 0))
    kept = host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).filter("kept").select("doc_id").toPandas()["doc_id"]
    assert sorted(kept) == list(range(100, 601))


def test_license_join_equals_comparing_all_pairs(spark):
    pick = random.Random(6)
    words = sorted({w for _, n in licenses.NOTICES for w in re.findall("[a-z0-9]+", n.lower())})
    texts = []
    for _ in range(300):
        notice = re.findall("[a-z0-9]+", pick.choice(licenses.NOTICES)[1].lower())
        texts.append(" ".join(pick.sample(notice, max(1, len(notice) - pick.randint(0, 3))) + pick.choices(words, k=3)))
    for r in licenses.scan_licenses(docs_of(spark, texts)).collect():
        own = set(texts[r.doc_id].split())
        sets = [(label, set(re.findall("[a-z0-9]+", n.lower()))) for label, n in licenses.NOTICES]
        held = [(len(own & w) / len(w), len(w), label, w) for label, w in sets if len(own & w) / len(w) >= licenses.MIN_CONTAINMENT - 1e-9]
        # Of two notices with nearly the same words, only the better match counts.
        alike = lambda a, b: len(a & b) / min(len(a), len(b)) >= licenses.MIN_CONTAINMENT - 1e-9
        best = {x[2] for x in held if not any(y[:2] > x[:2] and alike(x[3], y[3]) for y in held)}
        assert set(r.notices) == best


def test_wrapped_license_notices_are_found(spark):
    # Usual file headers, in made-up files.
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not given with this file",
    }
    texts, wanted = [], []
    for label, header in headers.items():
        for width in (25, 40, 68):
            for before in (0, 17, 50, 101):
                texts.append("\n".join(["code " * 7] * (before // 7) + ["x " * (before % 7), *textwrap.wrap(header, width, subsequent_indent=" * "), "more code"] + ["end"] * 90))
                wanted.append([label])
        texts.append("\n".join(f"{word} {'code ' * 30}" for word in header.split()))
        wanted.append([])
    assert {r.doc_id: r.notices for r in licenses.scan_licenses(docs_of(spark, texts)).collect()} == dict(enumerate(wanted))


def test_patterns_and_field_find_personal_data(spark, data_dir):
    # Made-up addresses and numbers.
    text = "Mail jo.do@mail.example.org, or 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111; +1 (373) 555-7615."
    assert [(text[s.start : s.end], s.kind) for s in personal_data.pattern_spans(text)] == [
        ("jo.do@mail.example.org", 0), ("10.0.0.255", 1), ("4111 1111 1111 1111", 2), ("+1 (373) 555-7615", 3),
    ]
    labelled = personal_data.labelled_runs(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))
    rows = labelled.toPandas()
    targets = [list(map(int, x)) for x in rows["labels"]]
    features = [np.array(x).reshape(len(y), -1) for x, y in zip(rows["features"], targets, strict=True)]
    cut = len(rows) * 4 // 5
    found = personal_data.decode(features[cut:], personal_data.train(features[:cut], targets[:cut]))
    right = [a == b for path, want in zip(found, targets[cut:], strict=True) for a, b in zip(path, want, strict=True)]
    assert cut > 100 and np.mean(right) > 0.95


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(9)
    base = [[f"w{pick.randint(0, 400)}" for _ in range(150)] for _ in range(25)]
    texts = [" ".join(w if pick.random() > 0.01 else "new" for w in pick.choice(base)) for _ in range(250)] + ["", None]
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (2**64 - 1)).bit_count() <= 3 and group[i] != group[j]:
                new, old = sorted((group[i], group[j]))
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group and len(set(group)) > 20


@pytest.mark.parametrize("rows,distance", [(10**3, 3), (10**10, 3), (10**6, 5), (10, 0)])
def test_search_plans_miss_no_close_pair(rows, distance):
    bits = np.random.default_rng(1).integers(0, 2, (300, 64)).astype(float)
    assert sum(p.radius + 1 for p in simhash.search_plan(bits, rows, distance)) == distance + 1


def test_pipeline_keeps_clean_documents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    clean = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").limit(2).collect()]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([clean[0], clean[0], clean[1], f"{clean[1][:900]} {item}", None, "12 34"])]
    spark.createDataFrame([*rows, rows[2]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 2]


def test_documents_without_any_language_label_stay(spark):
    docs = docs_of(spark, ["plain text", None, "12 34", "", "日本語"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [0, 4]


def test_near_duplicates_with_missing_and_shared_ids(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    rows = [(None, a), (None, a), (None, b), (5, c), (5, d), (1, c), (7, e), (7, e), (None, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=lambda x: x[1]) == [(None, a), (None, b), (1, c), (5, d), (7, e)]
