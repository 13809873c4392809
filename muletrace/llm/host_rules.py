"""Quality rules for web texts, judged by document and by the host that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.llm.columns import let
from muletrace.sources.sinks import new_work_path

#: White space between words, and characters that count as symbols.
BLANK, WORD_CHARACTER, SYMBOL = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]", r"[#*$%&|<>]"
#: Words of a window that counts as repeated if it occurs again, and the limits of the document rules.
WINDOW, MIN_WORDS, MAX_REPEATED_PERCENT = 8, 20, 30
#: The shrunken failure rate above which all documents of a host are dropped.
MAX_HOST_RATE = 0.5


def covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur again; ``windows`` has the hash of the window at each word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def again(sorted_windows: Column) -> Column:
        same = lambda w, i: F.get(sorted_windows, i)["hash"].eqNullSafe(w["hash"])
        return F.filter(sorted_windows, lambda w, i: same(w, i - 1) | same(w, i + 1))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(placed, lambda p: let(F.sort_array(F.transform(again(p), lambda w: w["at"])), covered))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.when(
        F.size(h) > WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered_words(w)).otherwise(0)
    return let(hashes, lambda h: let(windows(h), count))


def text_measures(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated words, as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return F.struct(
        of_words.alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def shrunken_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate``: the share of failures of each host, drawn towards that of its peers.

    ``hosts`` has ``documents`` and ``failures``.  All hosts together give a beta prior.  Its
    mean is the failure rate of all documents; it is worth as many documents as
    fit the spread between hosts, after taking out the spread that chance alone causes in hosts of
    their sizes.  The more alike the hosts, the closer small ones stay to the mean; large
    ones keep their own rate.
    """
    documents, failures = F.col("documents").cast("double"), F.col("failures").cast("double")
    count, total, failed, squares, spread = hosts.agg(
        F.count("*"), F.sum(documents), F.sum(failures), F.sum(documents**2), F.sum(failures**2 / documents)
    ).first()
    mean = failed / total if total else 0.0
    worth = 1.0
    if count > 1 and 0 < mean < 1:
        # Share of the variance of single documents that lies between hosts.
        chance = count - 1
        between = ((spread - total * mean**2) / (mean * (1 - mean)) - chance) / max(total - squares / total - chance, 1e-9)
        worth = min(max(1.0, 1 / between - 1), total) if between > 0 else total
    return hosts.withColumn("rate", (F.col("failures") + mean * worth) / (F.col("documents") + worth))


def judge_documents(
    docs: DataFrame, max_host_rate: float = MAX_HOST_RATE, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Measures of every text, whether it fails the document rules, and whether it is kept.

    A text fails with fewer than 20 words, or if over 30 % of its words lie in repeated
    windows.  Failures are counted per host, and a host whose shrunken failure
    rate exceeds ``max_host_rate`` loses all its documents.  Null texts have no
    words and fail; documents without a host are judged by themselves.  Returns a
    row per input row.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "text-measures")
    found = docs.select(F.col(id_col), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
    found.select(id_col, "host", "m.words.*", "m.n_symbols", "m.n_dup_lines").write.parquet(path)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = spark.read.parquet(path).withColumn("base_failed", failed)
    hosts = rows.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    bad = shrunken_rates(hosts).filter(F.col("rate") > max_host_rate).select("host", F.lit(True).alias("bad_host"))
    judged = rows.join(bad, "host", "left").withColumn("kept", ~F.col("base_failed") & F.col("bad_host").isNull())
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether its text and its host pass."""
    return judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
