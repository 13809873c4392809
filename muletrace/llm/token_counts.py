"""Token counts of texts by a transducer that is compiled from a piece vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from muletrace.llm.batches import small
from muletrace.llm.bpe import Cache, merge_symbols

#: The letter that stands for a space in pieces.
SPACE = "▁"
#: Characters of one chunk; longer texts are counted chunk by chunk.
CHUNK_CHARS = 1 << 16
#: States that a worker keeps before it compiles afresh.
MOST_STATES = 250_000
#: Model-file codes of the piece kinds that text can produce.
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5


class State(dict):
    """What the text so far means for the tokens to come; maps each next letter to a state and a change in the count.

    ``starts`` has an entry for each place from which a piece may still grow past the
    end: the letters since then, the token before them (empty if no piece could
    join the two), and the tokens counted since then.
    """

    __slots__ = ("machine", "starts")

    def __init__(self, machine: TokenCounter, starts: tuple):
        self.machine, self.starts = machine, starts

    def __missing__(self, letter: str) -> tuple[State, int]:
        made = self[letter] = self.machine.transition(self.starts, letter)
        return made


class StateMap(NamedTuple):
    """Where a chunk leads from any state, and the tokens that it adds on the way.

    After a letter that no piece joins to the one before, the state no longer
    depends on where the chunk was entered.  ``head`` has the letters up to there;
    ``count`` and ``exit`` say what the rest does.  Without such a letter, ``exit`` is None.
    """

    head: str
    count: int
    exit: State | None


class TokenCounter:
    """A deterministic transducer from letters to token counts.

    Pieces in a row are the encoding of a text exactly if each two neighbours are the
    encoding of their own letters.  So exactly one token ends at each letter, given the
    tokens that end before it, and pieces of bounded length need a bounded past.
    Transitions are annotated with the change in the number of tokens, which is negative
    where a longer token replaces several.  A state is compiled when a text first reaches it.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        scores = {p.piece: p.score for p in spec.pieces if p.type in (NORMAL, USER_DEFINED, UNUSED)}
        by_rank = sorted(scores, key=scores.get, reverse=True)
        self.pieces = {p: p for p in by_rank}
        self.growing = {p[:i]: p[:i] for p in by_rank for i in range(1, len(p))}
        self.inner = {p[i : i + 2] for p in by_rank for i in range(len(p) - 1)}
        ranks = {}
        for rank, piece in enumerate(by_rank):
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                if (a in scores or cut == 1) and (b in scores or len(b) == 1):
                    ranks[a, b] = rank
        #: Whether two tokens in a row are the encoding of their letters.
        self.neighbours = Cache(lambda pair: merge_symbols(list("".join(pair)), ranks, by_rank) == [t for t in pair if t])
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = State(self, (("", "", 0),))

    def transition(self, starts: tuple, letter: str) -> tuple[State, int]:
        """The state after one more letter, and the change in the count."""
        *older, (_, last, _) = starts
        joined = last if last[-1:] + letter in self.inner else ""
        starts = (*older, ("", joined, 0))
        for letters, before, since in starts:
            token = letters + letter
            if (not letters or token in self.pieces) and self.neighbours[before, token]:
                change = (1 if token in self.pieces else len(letter.encode("utf-8"))) - since
                break
        # States share the strings of the vocabulary, which saves most of their memory.
        grown = [(g, before, since + change) for s, before, since in starts if (g := self.growing.get(s + letter))]
        key = (*grown, ("", self.pieces.get(token, token), 0))
        if key not in self.states:
            if len(self.states) >= MOST_STATES:
                self._restart()
            self.states[key] = State(self, key)
        return self.states[key], change

    def run(self, state: State, letters: str) -> tuple[State, int]:
        """The state after ``letters`` and the tokens that they add."""
        total = 0
        for letter in letters:
            state, change = state[letter]
            total += change
        return state, total

    def state_map(self, chunk: str) -> StateMap:
        """What a chunk does to any state."""
        for at in range(1, len(chunk)):
            if chunk[at - 1 : at + 1] not in self.inner:
                state, count = self.run(self.start, chunk[at:])
                return StateMap(chunk[:at], count, state)
        return StateMap(chunk, 0, None)

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two chunks in a row; associative, so a scan may pair chunks in any order."""
        if a.exit is None:
            seam = self.state_map(a.head + b.head)
            return seam if b.exit is None else StateMap(seam.head, seam.count + b.count, b.exit)
        state, count = self.run(a.exit, b.head)
        return StateMap(a.head, a.count + count + b.count, state if b.exit is None else b.exit)

    def count(self, text: str, chunk_letters: int = CHUNK_CHARS) -> int:
        """Tokens of a text; an empty text has none."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk_letters:
            return self.run(self.start, text)[1]
        level = [self.state_map(text[i : i + chunk_letters]) for i in range(0, len(text), chunk_letters)]
        while len(level) > 1:
            pairs = [self.compose(a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = pairs + level[len(pairs) * 2 :]
        return self.run(self.start, level[0].head)[1] + level[0].count


_counters: dict[int, tuple[bytes, TokenCounter]] = {}


def count_tokens(
    docs: DataFrame, path: str | None = None, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``path`` names the model file; by default it is ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``.  Returns ``id_col``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``, one row per input row.  A null text counts as empty; names
    of special tokens inside a text are ordinary text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as fh:
        shared = docs.sparkSession.sparkContext.broadcast(fh.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(shared.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = shared.value, TokenCounter(shared.value)
        counter = _counters[key][1]
        for texts in small(batches):
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every document in tokens, to plan training sequences of at most 4,096 tokens."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"))
