"""Languages of a text as a mixture, from character n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.batches import small

#: Characters of an n-gram, and the number of cells into which n-grams are hashed.
NGRAM, CELLS = 3, 1 << 14
#: Passes of each mixture fit.
PASSES = 12
#: Cost of each further language, in units of the logarithm of a text's n-gram count.
#: Neighbouring n-grams overlap, so the usual half unit would add languages too easily.
PENALTY = 2.0
#: The prediction for texts without a letter.
UNDETERMINED = "und"
#: Texts that are fitted together.
FIT_TEXTS = 64


def cells(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text and how often each occurs; white space and digits all count as a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 65, np.uint32(32), codes)
    mixed = np.zeros(len(codes) - NGRAM + 1, np.uint32)
    for i in range(NGRAM):
        mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint32(0x9E3779B1)
    counts = np.bincount(mixed >> np.uint32(18), minlength=CELLS)
    used = np.flatnonzero(counts)
    return used, counts[used]


class Model(NamedTuple):
    """Log-likelihood of each n-gram cell in each language."""

    languages: list[str]
    scores: np.ndarray


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the n-grams of all labelled texts per language.

    Texts are counted inside the tasks, which pass on one count per language and
    cell.  The result has a fixed number of cells per language and fits the
    driver and the workers.  Rows with a null text or language are skipped.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                used, counts = cells(text)
                totals.setdefault(lang, np.zeros(CELLS, np.int64))[used] += counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "cell": used, "n": counts[used]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = rows.mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((CELLS, len(languages)))
    counts[found["cell"], found["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = found["n"]
    smooth = counts + 0.5
    return Model(languages, np.log(smooth / smooth.sum(axis=0)))


def fit(likely: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the language shares of several texts at once.

    ``likely`` has the likelihood of each n-gram (row) in each language, scaled
    by row; the rows of a text begin at its entry of ``starts``.  ``allowed`` marks the
    languages that a text may use.  Returns the shares and the scaled log-likelihoods.
    """
    sizes = np.diff(np.append(starts, len(counts)))
    total = np.add.reduceat(counts, starts)[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(PASSES):
        joint = likely * np.repeat(shares, sizes, axis=0)
        joint *= (counts / joint.sum(axis=1))[:, None]
        shares = np.add.reduceat(joint, starts, axis=0) / total
    fitted = (likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(counts * np.log(fitted), starts)


def mixtures(texts: list[str], model: Model) -> np.ndarray:
    """The share of every language in each text.

    The full mixture ranks the languages.  Sets of its first one, two, ... up to all
    languages are then fitted, and the set with the best penalised likelihood is
    kept; the other languages get no share.  Larger sets are left out once their
    penalty outweighs all that any mixture could gain.
    """
    found = [cells(t) for t in texts]
    counts = np.concatenate([c for _, c in found]).astype(float)
    starts = np.concatenate(([0], np.cumsum([len(u) for u, _ in found])[:-1])).astype(int)
    scores = model.scores[np.concatenate([u for u, _ in found])]
    likely = np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-9)
    full, reached = fit(likely, counts, starts, np.ones((len(texts), len(model.languages))))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    total = np.add.reduceat(counts, starts)
    cost = PENALTY * np.log(total)
    # By Jensen's inequality, no mixture exceeds the full one by more than its steepest slope allows.
    mixed = (likely * np.repeat(full, np.diff(np.append(starts, len(counts))), axis=0)).sum(axis=1)
    slope = np.add.reduceat(likely * (counts / mixed)[:, None], starts, axis=0).max(axis=1) / total
    most = reached + total * np.log(slope)
    best, shares = np.full(len(texts), -np.inf), full
    for size in range(1, len(model.languages) + 1):
        if (most - size * cost < best).all():
            break
        fitted, gain = fit(likely, counts, starts, (rank < size).astype(float)) if size < len(model.languages) else (full, reached)
        gain = gain - size * cost
        shares = np.where((gain > best)[:, None], fitted, shares)
        best = np.maximum(best, gain)
    return shares


def predictor(spark: SparkSession, model: Model):
    """A column function from text to its languages: ``lang``, ``score`` and ``mix``.

    ``mix`` maps each language of the text to its share, ``lang`` is the one with
    the largest share, ``score``.  A text that is null or has no letter gives
    ``und``, 0 and an empty map, and so does every text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, mix map<string,double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in small(batches, FIT_TEXTS):
            out = [(UNDETERMINED, 0.0, {})] * len(texts)
            lettered = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
            if lettered:
                for i, shares in zip(lettered, mixtures([texts.iloc[i] for i in lettered], known), strict=True):
                    top = int(shares.argmax())
                    mix = {known.languages[k]: float(shares[k]) for k in np.flatnonzero(shares > 0)}
                    out[i] = known.languages[top], min(float(shares[top]), 1.0), mix
            yield pd.DataFrame(out, columns=["lang", "score", "mix"])

    return predict


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that is kept from learning, by the checksum of the id; those without an id are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from_documents(docs: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out."""
    return learn(docs.filter(~held_out()))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document and its share, from the text alone."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    predict = predictor(spark, learn_from_documents(docs))
    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.mix").alias("languages"))
