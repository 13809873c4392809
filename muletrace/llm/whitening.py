"""Whitening of embeddings: uncorrelated components of equal variance, strongest first."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.sources.sinks import new_work_path

#: Entries become whole numbers of 1/64, moved up by a million.
STEPS, OFFSET = 64, 1_000_000
#: An entry beyond this size is taken for damaged, like one that is not finite.
LARGEST_ENTRY = 2.0**50
LARGEST_LONG = 2**63 - 1


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The matrix with the eigenvectors of symmetric ``a`` and the signs of its eigenvalues.

    Dynamically weighted Halley iteration.  ``low`` bounds the singular values
    from below; the weights that it gives bring all of them to one within seven
    steps.  Early steps use an orthogonal factorisation, which stays accurate
    however small ``low`` is, later ones the cheaper Cholesky factorisation.
    """
    n, eye = len(a), np.eye(len(a))
    x, low = a / np.linalg.norm(a), 1e-17
    for _ in range(12):
        d = math.cbrt(4 * (1 - low**2) / low**4)
        first = math.sqrt(1 + d) + math.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        if third > 100:
            q = np.linalg.qr(np.vstack([math.sqrt(third) * x, eye]))[0]
            step = (first - second / third) / math.sqrt(third) * (q[:n] @ q[n:].T)
        else:
            root = np.linalg.inv(np.linalg.cholesky(eye + third * (x.T @ x)))
            step = (first - second / third) * (x @ root.T @ root)
        before, x = x, second / third * x + step
        x = (x + x.T) / 2
        low = min(1.0, low * (first + second * low**2) / (1 + third * low**2))
        if 1 - low < 1e-15 and np.linalg.norm(x - before) < 1e-5:
            break
    return x


def halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a value between the eigenvalues of ``a``.

    The polar factor of ``a``, shifted by that value, gives the projector on the
    upper subspace.  The mean eigenvalue always has some on either side; if it is
    itself one, a value near it is taken.  None if all eigenvalues are equal.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / math.sqrt(n)
    if spread <= 1e-300 or spread <= 4 * np.finfo(float).eps * abs(mean):
        return None
    random = np.random.default_rng(n)
    for shift in [0.0, *random.uniform(-0.5, 0.5, 50)]:
        sign = polar_factor(a - (mean + shift * spread) * np.eye(n))
        rank = round((np.trace(sign) + n) / 2)
        if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-8:
            projector = (np.eye(n) + sign) / 2
            basis = random.standard_normal((n, rank))
            for _ in range(3):
                full = np.linalg.qr(projector @ basis, mode="complete")[0]
                basis = full[:, :rank]
            return full[:, :rank], full[:, rank:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, as columns, by splitting subspaces down to single directions."""
    values, vectors = [], []
    waiting = [np.eye(len(covariance))]
    while waiting:
        basis = waiting.pop()
        inner = basis.T @ covariance @ basis
        parts = halves((inner + inner.T) / 2) if len(inner) > 1 else None
        if parts:
            waiting += [basis @ part for part in parts]
        else:
            values += np.diag(inner).tolist()
            vectors += list(basis.T)
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors).reshape(covariance.shape)[order].T


def summed(vectors: DataFrame, dimension: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all rows of ``vectors``, whose only column is ``x``.

    Each task adds up its own rows, and Spark adds the tasks, so the driver gets one array of fixed size.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(batch.column(0).flatten().to_numpy().reshape(-1, dimension)).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = vectors.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def whole_numbers(vector: Column) -> Column:
    """The entries in steps of 1/64 as longs, or null if the vector or an entry is null, not finite or damaged."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET))


def whiten(embeddings: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the strongest components of all vectors, scaled to unit variance.

    Mean and covariance are those of the distinct vectors, so copies do not weigh more.
    Rows with a null vector or a null, non-finite or damaged entry are left out, and so are
    vectors that are not as long as most distinct ones.  A component without
    variance cannot be scaled and is left out.  Repeated rows are kept.

    Returns a row per vector and component: ``id_col``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (n² times the squared distance from the
    mean, in steps of 1/64; null where it exceeds a long), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the measured covariance of the result is from the identity).
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x")).filter("size(x) > 0")
    path = new_work_path(spark, "distinct-vectors")
    rows.select("x").distinct().withColumn("entries", F.size("x")).write.parquet(path)
    stored = spark.read.parquet(path)
    lengths = stored.groupBy("entries").count().orderBy(F.desc("count"), F.desc("entries")).first()
    dimension, n = (lengths["entries"], lengths["count"]) if lengths else (0, 1)
    fit = stored.filter(F.col("entries") == dimension).select("x")
    sums = [int(s) for s in summed(fit, dimension, lambda x: x.sum(axis=0), "bigint")]
    # Whole and fractional part of the mean, so that centring loses no digits.
    whole = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    fraction = np.array([r / n for r in rest])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - fraction

    def products(y: np.ndarray) -> np.ndarray:
        return y.T @ y

    covariance = summed(fit, dimension, lambda x: products(centred(x)), "double").reshape(dimension, dimension) / n
    values, vectors = principal_components(covariance)
    total = np.trace(covariance)
    used = int((values[:components] > dimension * np.finfo(float).eps * total).sum())
    scaled = vectors[:, :used] / np.sqrt(values[:used])
    after = summed(fit, dimension, lambda x: products(centred(x) @ scaled), "double") if used else np.empty(0)
    error = float(np.abs(after.reshape(used, used) / n - np.eye(used)).max(initial=0))

    def deviations(x: np.ndarray) -> list[int | None]:
        near = x - whole
        largest = n * (int(np.abs(near).max(initial=0)) + 1)
        if dimension * largest**2 <= LARGEST_LONG:
            return ((n * near - np.array(rest, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((near.astype(object) * n - np.array(rest, object)) ** 2).sum(axis=1)
        return [d if d <= LARGEST_LONG else None for d in exact]

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch.to_list(), np.int64).reshape(-1, dimension)
            found = pd.DataFrame({"deviation": pd.array(deviations(x), "Int64")})
            yield found.assign(whitened=list(centred(x) @ scaled))

    placed = rows.filter(F.size("x") == dimension).select("id", project("x").alias("found"))
    return placed.select("id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit([float(v / total) for v in values[:used]]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their sixteen strongest components, for similarity search without dominant directions."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
