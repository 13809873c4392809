"""Byte-pair encoding of texts with a published vocabulary, and decoding of the ids."""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small

#: Entries that one worker keeps per cache before it starts afresh, and the longest text that it keeps.
CACHE_ENTRIES = 250_000
CACHE_LENGTH = 48


def merge_symbols(symbols: list, ranks: dict, merged: list) -> list:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals.

    ``ranks`` maps a pair of symbols to the rank of its merge, and ``merged`` has the
    symbol that each rank makes.  The symbols form a doubly linked list; a priority
    queue holds the possible merges, each as one number: its rank, then its place.
    An entry whose symbols have changed since it was queued is stale and skipped.
    """
    n = len(symbols)
    rank_of = ranks.get
    queue = [rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    if not queue:
        return symbols
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heapq.heapify(queue)
    while queue:
        entry = heapq.heappop(queue)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = after[i]
        if j >= n or rank_of((symbols[i], symbols[j])) != rank:
            continue
        made = merged[rank]
        symbols[i], symbols[j] = made, None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := rank_of((made, symbols[k]))) is not None:
                heapq.heappush(queue, rank << 32 | i)
        h = before[i]
        if h >= 0 and (rank := rank_of((symbols[h], made))) is not None:
            heapq.heappush(queue, rank << 32 | h)
    return [s for s in symbols if s is not None]


class Cache(dict):
    """Results of ``make`` by text, forgotten together when there are too many."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, text):
        made = self.make(text)
        if len(text) <= CACHE_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[text] = made
        return made


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


#: Lower-case forms of letters added in Unicode 16 and 17, which Python's tables lack.
NEW_LOWER_CASE = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
    **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}


#: Letters added after Unicode 16.  The library cuts them like symbols.
NEWER_LETTERS = re.compile(
    "[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    "\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    "\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    "\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    "\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    "\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    "\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    "\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)
#: All letters that need a look at the two tables above.
NEWER = re.compile("[" + "".join(map(chr, NEW_LOWER_CASE)) + NEWER_LETTERS.pattern[1:])


class WordCodec:
    """Encoder for a vocabulary with an end-of-word mark, from its JSON file's content.

    Texts are composed (NFC) and lower-cased, white space is dropped, and the
    file's own pattern cuts words.  Special tokens inside a text get their own id.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.suffix = model["end_of_word_suffix"]
        self.vocab = vocab
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        self.letters = byte_letters()
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = Cache(self._word)

    def _word(self, word: str) -> bytes:
        letters = [self.letters[b] for b in word.encode("utf-8")]
        letters[-1] += self.suffix
        return np.array(merge_symbols([self.vocab[x] for x in letters], self.ranks, self.merged), "<u4").tobytes()

    def _cut(self, text: str) -> list[str]:
        """The words of a text; the pattern leaves out white space."""
        if text.isascii():
            return self.pattern.findall(text.lower())
        # Lower-casing goes by single characters, so a final sigma has no form of its own.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not NEWER.search(plain):
            return self.pattern.findall(plain)
        plain = plain.translate(NEW_LOWER_CASE)
        return [plain[m.start() : m.end()] for m in self.pattern.finditer(NEWER_LETTERS.sub("\ufffd", plain))]

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self._cut(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.cut is None or not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.cut.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else self._plain(p) for i, p in enumerate(parts)
        )


class TokenNames(dict):
    """The vocabulary string of each id, from the same file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        super().__init__({i: name for name, i in spec["model"]["vocab"].items()})
        self.update({t["id"]: t["content"] for t in spec["added_tokens"]})

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, with a space between tokens."""
        return " ".join(map(self.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_built: dict[type, tuple[str, object]] = {}


def _build(kind: type, shared):
    """This worker's ``kind`` for a broadcast vocabulary; it outlives the task."""
    if kind not in _built or _built[kind][0] != shared.value:
        _built[kind] = shared.value, kind(shared.value)
    return _built[kind][1]


def _vocabulary(spark: SparkSession, path: str | None):
    """Ship the vocabulary file (a few MB, whatever the corpus) to the executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as fh:
        return spark.sparkContext.broadcast(fh.read())


def coder(spark: SparkSession, path: str | None = None):
    """A column function from text to its token ids, ``ids``, and the text that they decode to, ``decoded``.

    Ids are packed as little-endian unsigned 32-bit integers.  A null text encodes as
    an empty one.  ``path`` names the vocabulary's JSON file; by default it is
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.  One worker does both steps, so ids
    do not travel between processes.
    """
    shared = _vocabulary(spark, path)

    @F.pandas_udf("ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec, names = _build(WordCodec, shared), _build(TokenNames, shared)
        for texts in small(batches):
            ids = [codec.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [names.decode(i) for i in ids]}, dtype=object)

    return code


def token_count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``id_col``, ``ids``, ``n_tokens``, ``decoded``.

    One row per input row, repeated rows included.  Null and empty texts have no
    tokens and decode as an empty text.  Other columns are left out.
    """
    spark = docs.sparkSession
    coded = docs.select(F.col(id_col), coder(spark, path)(F.col(text_col)).alias("coded"))
    return coded.select(id_col, "coded.ids", token_count(F.col("coded.ids")).alias("n_tokens"), "coded.decoded")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text, to compare tokenizer builds."""
    coded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
