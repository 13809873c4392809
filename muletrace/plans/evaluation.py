"""Jobs that evaluate upstream mule scores against the known labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import evaluation
from muletrace.sources.tables import read_scores, read_table


def pairs(spark: SparkSession, base: str) -> DataFrame:
    preds = read_scores(spark, base)
    return evaluation.labelled_pairs(preds, read_table(spark, base, "mule_labels"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.roc_auc(pairs(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.average_precision(pairs(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_matrix(pairs(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.classification_report(pairs(spark, base))


def precision_recall_curve(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.precision_recall_curve(pairs(spark, base)).select("threshold", "tp", "fp", "precision", "recall")


def threshold_for_recall(spark: SparkSession, base: str, target: float = 0.85) -> DataFrame:
    return evaluation.threshold_for_recall(pairs(spark, base), target)


def score_calibration_bands(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.score_calibration_bands(pairs(spark, base))
