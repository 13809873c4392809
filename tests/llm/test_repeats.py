"""Repeated lines and periodic runs against plain versions, odd rows included."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from muletrace.llm import periodic_runs, repeated_lines

ASCII_BLANK = " \t\n\x0b\x0c\r"
#: Made-up lines that many texts share; some differ in case, blanks at the ends or non-ASCII letters only.
LINES = [
    "Subscribe to our weekly letter", "  SUBSCRIBE to our weekly letter\t", "ÉCOLE ouverte tous les jours", "école ouverte tous les jours",
    "short line", "nineteen letters ab", "twenty letters in it", "", "x" * 3000, "日本語の行は二十文字より長くなければならないのです",
]


def without_shared_lines(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """(id, lines, dropped lines, text) of every row, by comparing all lines as texts."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    key = lambda line: line.strip(ASCII_BLANK).translate(lower)
    holders = defaultdict(list)
    for doc, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(doc)

    def dropped(doc, line):
        held = holders[key(line)]
        return len(key(line)) >= 20 and len(held) >= 3 and doc != max((d for d in held if d is not None), default=None)

    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [line for line in lines if not dropped(doc, line)]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return out


def table(spark, rows):
    """Rows with extra columns that are named like the operators' own."""
    clash = {c: F.lit("other") for c in ("id", "mark", "line", "lines", "keeper", "runs", "found", "at", "of", "n_lines")}
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(clash)


def test_shared_lines_stay_in_the_largest_document_only(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choices(LINES, k=rng.randrange(6)) + [f"a line of document {i} only"])) for i in range(300)]
    rows += [(300, None), (301, ""), (None, LINES[0]), (None, None), (7, rows[7][1]), (7, LINES[0]), (302, "\n\n" + LINES[8])]
    kept = repeated_lines.drop_repeated_lines(table(spark, rows).repartition(7))
    assert kept.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(without_shared_lines(rows), key=repr)
    assert repeated_lines.drop_repeated_lines(table(spark, rows).limit(0)).count() == 0


def test_lines_of_rows_without_any_id_stay(spark):
    rows = [(None, LINES[0])] * 4
    assert [tuple(r) for r in repeated_lines.drop_repeated_lines(table(spark, rows)).collect()] == [(None, 1, 0, LINES[0])] * 4


def test_full_filters_change_no_result(spark, monkeypatch):
    """With filters far too small for the corpus, more lines are suspected and the exact count decides."""
    rows = [(i, f"line number {j} is long enough\nand number {i} is alone here") for i, j in enumerate([*range(500), 1, 1, 2])]
    monkeypatch.setattr(repeated_lines, "SMALLEST", 2**10)
    monkeypatch.setattr(repeated_lines, "LARGEST", 2**10)
    monkeypatch.setattr(repeated_lines, "SEGMENT", 2**5)
    kept = repeated_lines.drop_repeated_lines(table(spark, rows))
    assert sorted(map(tuple, kept.collect())) == sorted(without_shared_lines(rows))


def test_filter_holds_every_line_seen_twice():
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 2**63, (4000, 2)).astype(np.uint64)
    seen = repeated_lines.SeenLines(2**16)
    for part in digests, digests[:500], np.repeat(digests[500:600], 2, axis=0):
        seen.add(part)
    held = seen.holds(seen.twice, digests)
    assert held[:600].all() and held[600:].mean() < 0.1


def runs_by_comparison(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying all periods."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            size = at + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + size - p)) for p in range(1, period))
            if size >= max(6, 4 * period) and not smaller:
                found.add((start, size, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng: random.Random) -> list[int]:
    letters = rng.choice([1, 2, 3, 5])
    words = [rng.randrange(letters) for _ in range(rng.randrange(40))]
    group = [rng.randrange(letters) for _ in range(rng.randrange(1, 9))]
    at = rng.randrange(len(words) + 1)
    return words[:at] + group * rng.randrange(1, 7) + words[at:]


def test_runs_are_those_found_by_trying_all_periods():
    rng = random.Random(2)
    for _ in range(1500):
        words = random_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == runs_by_comparison(words)


def test_texts_lose_the_repetitions_of_their_runs(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "é\xa0b " * 9, "x y " * 40_000, "tail " * 7]
    texts += [" ".join("abcde"[w] for w in random_words(rng)) for _ in range(300)]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    found = periodic_runs.collapse_runs(table(spark, rows).coalesce(1)).collect()
    assert [r["doc_id"] for r in found] == [i for i, _ in rows]
    for row, (_, text) in zip(found, rows, strict=True):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 1000:
            assert runs == runs_by_comparison(words)
        repeated = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert [tuple(r) for r in found[6]["runs"]] == [(0, 80_000, 2)]


def test_digest_row_names_the_run_that_repeats_most(spark):
    rows = [(1, "a b " * 4 + "c " * 6 + "d e f " * 7), (2, "no runs here"), (3, None)]
    first, second, third = periodic_runs.run_digests(table(spark, rows).coalesce(1)).collect()
    assert first[:6] == (1, 3, 14, 21, 3, 7000)
    assert second[1:6] == third[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_digests(table(spark, rows).limit(0)).count() == 0
