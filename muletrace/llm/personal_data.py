"""Personal data in texts: fixed patterns, and a conditional random field over word shapes."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small

KINDS = ("email", "ip", "card", "phone")
#: Characters before the @ of an address, and what must follow it.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts inside a run of digits, so runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
#: Words with a digit or an @; only they can be personal data of these kinds.
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
#: Runs of marked words in the labelled table, the most words of each, and the written examples beside them.
TRAINING_RUNS, TRAINING_WORDS, EXAMPLES = 4_000, 16, 3_000
#: Digits of a phone number; with fewer or more, a number that is no card is not personal.
PHONE_DIGITS = range(7, 16)
#: Cells into which shape features are hashed, and the passes of the training.
FEATURES, EPOCHS = 1 << 12, 60
#: Words times runs that are decoded together.
DECODE_CELLS = 1 << 18
SPANS = "array<struct<kind:string, start:int, end:int>>"


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's right check digit."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield Span(start, domain.end(), 0)
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Addresses, IP numbers, cards and phones that the fixed patterns find, in order."""
    if not HINT.search(text):
        return []
    found = [*emails(text)]
    found += [Span(*m.span(), 1) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(*m.span(), 2))
    found += [Span(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind))


def shape(word: str) -> str:
    """The word's shape: letters as a or A and digits as 9, where longer runs of letters count once."""
    plain = re.sub(r"[0-9]", "9", word)
    return re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", plain))


def checks(word: str) -> str:
    """Whether the word's digits have a card's check digit, and whether all its numbers fit in a byte."""
    digits = digits_of(word)
    return f"{12 <= len(digits) <= 19 and luhn(digits)} {all(len(n) < 4 and int(n) <= 255 for n in re.findall('[0-9]+', word))}"


def feature(name: str, value: str) -> int:
    return zlib.crc32(f"{name}={value}".encode("utf-8", "surrogatepass")) % FEATURES


class Run(NamedTuple):
    """Marked words in a row: their places in the text, and the shape features of each."""

    places: list[tuple[int, int]]
    features: np.ndarray


def runs(text: str) -> list[Run]:
    """The runs of marked words of a text; the words around a run only give it context."""
    if not HINT.search(text):
        return []
    places: list[list[tuple[int, int]]] = []
    for m in MARKED.finditer(text):
        if places and not text[places[-1][-1][1] : m.start()].strip():
            places[-1].append(m.span())
        else:
            places.append([m.span()])
    found = []
    starts, ends = [run[0][0] for run in places], [run[-1][1] for run in places]
    between = [text[a:b].split() for a, b in zip([0, *ends], [*starts, len(text)], strict=True)]
    for number, run in enumerate(places):
        before, after = between[number][-1:], between[number + 1][:1]
        cue = "".join(before).strip(":.,;()").lower()
        shapes = [shape(w) for w in ["".join(before), *(text[a:b] for a, b in run), "".join(after)]]
        rows = [
            (
                feature("word", shapes[i].strip(".,;:!?")),
                feature("digits", str(shapes[i].count("9"))),
                feature("marks", "".join(sorted({*shapes[i]} - {*"aA9"}))),
                feature("checks", checks(text[slice(*run[i - 1])])),
                feature("before", shapes[i - 1]),
                feature("after", shapes[i + 1]),
                feature("cue", cue),
            )
            for i in range(1, len(shapes) - 1)
        ]
        found.append(Run(run, np.array(rows)))
    return found


def labels(run: Run, spans: list[Span]) -> list[int]:
    """0 for each word outside all spans, else one more than the span's kind."""
    return [next((s.kind + 1 for s in spans if s.start < b and a < s.end), 0) for a, b in run.places]


class Field(NamedTuple):
    """Weights of a linear-chain conditional random field: by feature and label, and by pair of labels."""

    features: np.ndarray
    steps: np.ndarray


def padded(rows: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Batches of feature rows of similar length: their indices, the filled features and the lengths."""
    order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
    while order:
        count = max(1, DECODE_CELLS // len(rows[order[-1]]))
        batch, order = order[-count:], order[:-count]
        lengths = np.array([len(rows[i]) for i in batch])
        filled = np.zeros((len(batch), lengths.max(), rows[batch[0]].shape[1]), int)
        for at, i in enumerate(batch):
            filled[at, : len(rows[i])] = rows[i]
        yield batch, filled, lengths


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(rows: list[np.ndarray], targets: list[list[int]]) -> Field:
    """Fit the field to labelled runs by gradient ascent on the likelihood of whole label sequences.

    Words around a run are outside all spans, so sequences begin and end with label 0.
    """
    count = len(KINDS) + 1
    field = Field(np.zeros((FEATURES, count)), np.zeros((count, count)))
    squares = Field(np.full_like(field.features, 1e-6), np.full_like(field.steps, 1e-6))
    batches = [*padded(rows)]
    for _ in range(EPOCHS):
        slope = Field(-1e-3 * field.features, -1e-3 * field.steps)
        for batch, filled, lengths in batches:
            n, longest = filled.shape[:2]
            own = field.features[filled].sum(axis=2)
            forward, backward = np.zeros_like(own), np.zeros_like(own)
            forward[:, 0] = own[:, 0] + field.steps[0]
            for t in range(1, longest):
                forward[:, t] = own[:, t] + log_sum(forward[:, t - 1, :, None] + field.steps, 1)
            backward[np.arange(n), lengths - 1] = field.steps[:, 0]
            for t in range(longest - 2, -1, -1):
                further = log_sum(field.steps + (own[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where((t < lengths - 1)[:, None], further, backward[:, t])
            whole = log_sum(forward[:, 0] + backward[:, 0], 1)
            for at, i in enumerate(batch):
                want = targets[i]
                expect = np.exp(forward[at, : len(want)] + backward[at, : len(want)] - whole[at])
                gain = np.eye(count)[want] - expect
                np.add.at(slope.features, rows[i].ravel(), np.repeat(gain, rows[i].shape[1], axis=0))
                np.add.at(slope.steps, ([0, *want], [*want, 0]), 1)
                slope.steps[0] -= expect[0]
                slope.steps[:, 0] -= expect[-1]
                for t in range(1, len(want)):
                    slope.steps[...] -= np.exp(
                        forward[at, t - 1][:, None] + field.steps + own[at, t] + backward[at, t] - whole[at]
                    )
        for weights, change, square in zip(field, slope, squares, strict=True):
            square += change**2
            weights += 0.5 * change / np.sqrt(square)
    return field


def decode(rows: list[np.ndarray], field: Field) -> list[np.ndarray]:
    """The best labels of each run, by the Viterbi algorithm over batches of runs."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(rows)
    for batch, filled, lengths in padded(rows):
        own = field.features[filled].sum(axis=2)
        best = own[:, 0] + field.steps[0]
        back = np.zeros(own.shape, np.int8)
        last = np.where((lengths == 1)[:, None], best + field.steps[:, 0], 0)
        for t in range(1, own.shape[1]):
            ways = best[:, :, None] + field.steps
            back[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + own[:, t]
            last = np.where((lengths == t + 1)[:, None], best + field.steps[:, 0], last)
        path = np.zeros(own.shape[:2], int)
        label = last.argmax(axis=1)
        for t in range(own.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = np.where(t < lengths, back[np.arange(len(batch)), t, label], label)
        for at, i in enumerate(batch):
            out[i] = path[at, : lengths[at]]
    return out


def added_spans(text: str, found: list[Run], decoded: list[np.ndarray], known: list[Span]) -> list[Span]:
    """Words that the field labels alike in a row, without outer punctuation, where no pattern matched."""
    spans: list[Span] = []
    for run, path in zip(found, decoded, strict=True):
        i = 0
        while i < len(path):
            j = i + 1
            while j < len(path) and path[j] == path[i]:
                j += 1
            if path[i]:
                start, end = run.places[i][0], run.places[j - 1][1]
                inner = text[start:end].lstrip("[{<\"'" if ")" in text[start:end] else "([{<\"'")
                start = end - len(inner)
                end = start + len(inner.rstrip(".,;:!?)]}>\"'"))
                if start < end and not any(s.start < end and start < s.end for s in known):
                    spans.append(Span(start, end, int(path[i]) - 1))
            i = j
    return spans


def find_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and this together with what the field adds."""
    known, found = [pattern_spans(t) for t in texts], [runs(t) for t in texts]
    decoded = iter(decode([r.features for own in found for r in own], field))
    out = []
    for text, spans, own in zip(texts, known, found, strict=True):
        more = added_spans(text, own, [next(decoded) for _ in own], spans)
        out.append((spans, sorted(spans + more, key=lambda s: (s.start, s.kind))))
    return out


def labelled_runs(docs: DataFrame, text_col: str = "text", most: int = TRAINING_RUNS) -> DataFrame:
    """A small labelled table: at most ``most`` different runs of marked words with the patterns' labels.

    The runs are chosen by hash from all texts, so the table is the same at every run.
    Runs in which the patterns may have missed something, because words outside all spans have an @ or
    as many digits as a phone number, are left out.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"].dropna():
                spans = pattern_spans(text)
                for run in runs(text):
                    other = "".join(text[slice(*place)] for place, label in zip(run.places, labels(run, spans), strict=True) if not label)
                    if "@" in other or len(digits_of(other)) in PHONE_DIGITS:
                        continue
                    cut = slice(0, TRAINING_WORDS)
                    seen.add((tuple(run.features[cut].ravel().tolist()), tuple(labels(run._replace(places=run.places[cut]), spans))))
            yield pd.DataFrame([*seen], columns=["features", "labels"])

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(extract, "features array<int>, labels array<int>")
    return found.distinct().orderBy(F.xxhash64("features", "labels"), "features", "labels").limit(most)


def written_examples(count: int = EXAMPLES, seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """Made-up lines with personal data in forms that no pattern covers, or with other numbers, and the spans to find.

    The forms are phone numbers without a country code, addresses at local or non-ASCII
    domains, IP numbers of version 6, and card numbers with dots or slashes.
    """
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choices(string.digits, k=n))
    number = lambda form: re.sub("9+", lambda m: digits(len(m[0])), form)
    words = lambda n: ["".join(pick.choices(string.ascii_lowercase, k=pick.randint(2, 9))) for _ in range(n)]

    def card() -> str:
        start = f"4{digits(14)}"
        whole = next(start + d for d in string.digits if luhn(start + d))
        return pick.choice("./").join(whole[i : i + 4] for i in range(0, 16, 4))

    personal = {
        0: (("mail", "email", "write to", "contact", "from"), lambda: f"{words(1)[0]}@{pick.choice(['localhost', 'intranet', 'bücher.example', 'café-nord.example'])}"),
        1: (("host", "server", "address", "client", "ip"), lambda: ":".join([f"2001:db{digits(1)}", *(f"{pick.randrange(4096, 65536):x}" for _ in range(6))])),
        2: (("card", "visa", "paid with", "credit card"), card),
        3: (
            ("phone", "tel", "call", "fax", "mobile", "ring", "telephone", "dial"),
            lambda: number(pick.choice(["(999) 999-9999", "999-999-9999", "0999 9999999", "099 999 99999", "0999/999999", "999.999.9999"])),
        ),
    }
    other = (
        "2099-09-09", "09.09.2099", "9/9/2099", "99:99", "99:99:99", "v9.99.9", "9.9.9", "9,999.99", "$99", "99%", "978-9-99-999999-9", "#99999", "1999",
        "9999999999999999", "9999 9999 9999 9999", "99-99", "99.9999,99.9999", "20999999999999", "999999999", "INV-2099-999999", "x99f9a99c9", "999 999", "99 000 000", "9999x9999",
    )
    places = ("on", "at", "version", "order", "page", "invoice", "isbn", "id", "number", "about", "since", "costs", "total", "key", "token", "part")
    for _ in range(count):
        before, after = " ".join(words(pick.randint(0, 3))), " ".join(words(pick.randint(0, 3)))
        if pick.random() < 0.4:
            kind = pick.choice([0, 1, 2, 3, 3, 3])
            cues, value = personal[kind]
            lead = f"{before} {pick.choice(cues)}{pick.choice(['', ':', '.'])} ".lstrip()
            found = value()
            yield f"{lead}{found}{pick.choice(['', '.', ','])} {after}", [Span(len(lead), len(lead) + len(found), kind)]
        else:
            value = f"{pick.getrandbits(160):040x}" if pick.random() < 0.1 else number(pick.choice(other))
            if not luhn(digits_of(value)):
                yield f"{before} {pick.choice([*places, *words(4)])} {value} {after}", []


def learn(labelled: DataFrame) -> Field:
    """Train the field on a small labelled table and on written examples of what the patterns miss."""
    rows = labelled.toPandas()
    targets = [[*map(int, x)] for x in rows["labels"]]
    features = [np.array(x, int).reshape(len(y), -1) for x, y in zip(rows["features"], targets, strict=True)]
    for text, spans in written_examples():
        for run in runs(text):
            features.append(run.features)
            targets.append(labels(run, spans))
    return train(features, targets)


def finder(spark: SparkSession, field: Field):
    """A column function from text to ``patterns`` and ``spans``, arrays of kind, start and end in code points."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(f"patterns {SPANS}, spans {SPANS}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]
        for texts in small(batches):
            found = find_spans([t or "" for t in texts], shared.value)
            yield pd.DataFrame({"patterns": [named(a) for a, _ in found], "spans": [named(b) for _, b in found]})

    return find


def redactor(spark: SparkSession, field: Field):
    """A column function that puts the kind in angle brackets in the place of each span; a null text stays null."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in small(batches):
            out = []
            for text, (_, spans) in zip(texts, find_spans([t or "" for t in texts], shared.value), strict=True):
                parts, at = [], 0
                for s in spans:
                    if s.end > at:
                        parts += [text[at : s.start], f"<{KINDS[s.kind].upper()}>"] if s.start >= at else []
                        at = s.end
                out.append("".join([*parts, text[at:]]) if spans else text)
            yield pd.Series(out, dtype=object)

    return redact


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``id_col``, ``patterns`` (found by fixed patterns) and ``spans`` (all).

    Without ``field`` one is trained on labelled runs of these texts.  Spans of the
    field never overlap those of the patterns.  Null and empty texts have none;
    repeated rows give a row each.
    """
    find = finder(docs.sparkSession, field or learn(labelled_runs(docs, text_col)))
    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(id_col, "found.patterns", "found.spans")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind, for review before release."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(F.col("patterns")).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
