"""Conversations from reply trees, formatted for training with a mask of the text to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muletrace.sources.sinks import new_work_path

#: What marks turns in formatted text: ``<|role|>``, the text, then ``</s>``.
OPEN, CLOSE, END = "<|", "|>", "</s>"
#: Strings that must not appear in a text as they are: the marks here and those of other common templates.
CONTROL = (OPEN, CLOSE, END, "<s>", "[INST]", "[/INST]")
#: The first character of each; control strings may overlap.
STARTS = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Double each backslash and put one behind the first character of each control string."""
    return STARTS.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learned_role: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the places of the escaped texts that the model learns to write."""
    parts, at, learned = [], 0, []
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == learned_role:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(OPEN).partition(CLOSE)
        turns.append((unescape(role), unescape(text)))
    return turns


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every path from the first message of a tree to a message without replies.

    ``messages`` has ``tree``, ``id``, ``parent`` (null for a first message) and ``score``.
    Self-joins follow the replies backwards and double their reach each time, so
    a thread of n messages takes about log2(n) joins.  Only ids take part.  A
    parent that is missing counts as none; if an id repeats, its smallest parent counts;
    replies that form a ring have no first message and are left out.
    Returns ``tree``, ``leaf``, ``id`` and ``back`` (distance from the leaf).
    """
    nodes = _stored(messages.groupBy("tree", "id").agg(F.min("parent").alias("parent")), "messages")
    known = nodes.select("tree", F.col("id").alias("up"))
    hops = _stored(nodes.select("tree", "id", F.col("parent").alias("up")).join(known, ["tree", "up"]).select("tree", "id", "up"), "hops")
    answered = hops.select("tree", F.col("up").alias("id"))
    leaves = nodes.join(answered, ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= largest and not hops.isEmpty():
        further = paths.join(hops, ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), F.col("back") + reach)
        paths = _stored(paths.union(further), "paths")
        onward = hops.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        hops = _stored(hops.join(onward, ["tree", "up"]).select("tree", "id", F.col("top").alias("up")), "hops")
        reach *= 2
    endless = hops.select("tree", F.col("id").alias("leaf"))
    return paths.join(endless, ["tree", "leaf"], "left_anti")


def format_trees(messages: DataFrame, branches: int | None = None, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One formatted conversation for each chosen branch of each reply tree.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``.  Branches of
    a tree are ranked by the mean score of their messages, then by length, then
    by id; the first ``branches`` are formatted, or all.  Null roles and texts count as
    empty and null scores as zero.  Messages with a null ``tree`` form one tree.  Returns ``tree``, ``leaf``, ``branch`` (rank from 1),
    ``formatted`` and ``learned`` (places of the texts under the loss mask).
    """
    # A null inside a struct equals another one, so that messages without a tree find each other.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("name")))
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    named = messages.withColumn("score", F.coalesce("score", F.lit(0.0)))
    paths = _stored(root_to_leaf_paths(messages), "branches")
    scored = paths.join(named.groupBy("tree", "id").agg(F.max("score").alias("score")), ["tree", "id"])
    ranked = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("length"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf")
    ranked = ranked.select("tree", "leaf", F.row_number().over(order).alias("branch"))
    chosen = ranked if branches is None else ranked.filter(F.col("branch") <= branches)

    @F.pandas_udf("formatted string, learned array<struct<start:int, end:int>>")
    def write(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for threads in batches:
            done = [format_turns([(t["message"]["role"], t["message"]["text"]) for t in turns], learned_role) for turns in threads]
            yield pd.DataFrame({"formatted": [f for f, _ in done], "learned": [[{"start": a, "end": b} for a, b in m] for _, m in done]})

    single = named.groupBy("tree", "id").agg(F.min(message).alias("message"))
    turns = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "message")))
    threads = paths.join(single, ["tree", "id"]).groupBy("tree", "leaf").agg(turns.alias("turns")).join(chosen, ["tree", "leaf"])
    return threads.select("tree", "leaf", "branch", write("turns").alias("done")).select(F.col("tree.name").alias("tree"), "leaf", "branch", "done.*")


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as reply trees in which each row answers the one before.

    Rows that share a turn follow each other by role and text, and repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("id"))
    parent = F.when(F.col("id") > 1, F.col("id") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "id", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and describe it, to prove that nothing was lost.

    Rows without a ``conv_id`` are one conversation.  Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (roles and texts), ``loss_chars`` and
    ``loss_sha256`` (the texts under the loss mask) and ``formatted_chars``.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for texts, masks in batches:
            rows = []
            for text, mask in zip(texts, masks, strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[m["start"] : m["end"]]) for m in mask)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    done = format_trees(conversation_trees(conversations))
    return done.select(F.col("tree").alias("conv_id"), digest("formatted", "learned").alias("read")).select("conv_id", "read.*")
