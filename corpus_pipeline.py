"""From raw documents to token ids: the stages that prepare a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm import bpe, decontaminate, language, personal_data, simhash
from muletrace.sources.sinks import new_work_path


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str, accepted: tuple[str, ...] | None = None) -> DataFrame:
    """Keep the documents in which a language can be determined, and note it where ``lang`` is null.

    With ``accepted``, only documents whose main language, as determined from the text, is one of these
    stay.  If no language could be learned, because no document outside the held-out ones has a
    label, every document with a letter stays as it is.
    """
    model = language.learn_from_documents(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Spark would run a deterministic function twice: to filter, and again for the column.
    predict = language.predictor(spark, model).asNondeterministic()
    # Packed rows cannot clash with the new column, whatever their own columns are called.
    judged = docs.select(F.struct("*").alias("row"), predict("text")["lang"].alias("found"))
    wanted = F.col("found") != language.UNDETERMINED if accepted is None else F.col("found").isin(*accepted)
    named = F.coalesce("row.lang", "found").alias("lang")
    return judged.filter(wanted).select(*[named if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts: the one with the smallest id.

    Rows are told apart by id and text, so different texts may share an id or have
    none.  A document without an id stays if no other of its group has one.  Of rows
    that repeat both id and text, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    path = new_work_path(spark, "kept-documents")
    groups.filter("key = component_id").groupBy("key").agg((F.count("*") > 1).alias("repeated")).write.parquet(path)
    kept = spark.read.parquet(path)
    # Few rows repeat both id and text, so only the first join moves the texts.
    once = rows.join(kept.filter("not repeated"), "key")
    one_of_each = rows.join(kept.filter("repeated"), "key").dropDuplicates(["key"])
    return once.select("row.*").union(one_of_each.select("row.*"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redact = personal_data.redactor(spark, personal_data.learn(personal_data.labelled_runs(docs)))
    return docs.withColumn("text", redact("text")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
