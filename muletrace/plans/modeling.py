"""Master table, model tables, splits, and classifier training and scoring jobs.

The master table joins every account-level source once and is stored in the
session's shared folder. As long as the input files stay the same, model tables and
classifiers read it back instead of recomputing the lifetime features.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muletrace.config import BoostingPreset, ForestPreset
from muletrace.operators import dimensions, evaluation, model, preparation, resample, split
from muletrace.plans import features
from muletrace.sources import pointers
from muletrace.sources.sinks import new_work_path, shared_dir, stage, stage_for, write_csv
from muletrace.sources.tables import read_table

ACCT = "account_id"
LABEL = "is_mule"
MASTER_SOURCES = (
    "bank_txns", "txn_details", "bank_accounts", "account_schemes", "branches", "account_holders", "holders",
    "holder_profiles", "holder_products", "mule_labels", "scoring_accounts",
)
# All that tree learners read of a row; every job of a boosting round carries the description of its columns.
TRAINED_ON = (ACCT, LABEL, "features")
# Dropped from the classifier's inputs: freeze status leaks the outcome of an investigation.
FREEZE_FEATURES = ("account_frozen_flag", "account_status", "freeze_date_days", "unfreeze_date_days")


def master_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per account id seen in the account, label or scoring tables."""
    return _stored_table(spark, base, "master", lambda: _new_master_table(spark, base))


def _stored_table(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return stage_for([read_table(spark, base, source) for source in MASTER_SOURCES], name, build)


def _new_master_table(spark: SparkSession, base: str) -> DataFrame:
    labels = read_table(spark, base, "mule_labels")
    return preparation.build_master(
        preparation.account_universe(read_table(spark, base, "bank_accounts"), labels, read_table(spark, base, "scoring_accounts")),
        features.account_dimension(spark, base),
        features.customer_dimension(spark, base),
        read_table(spark, base, "account_holders"),
        features.lifetime_features(spark, base),
        features.account_age(spark, base),
        labels,
    )


def model_table_recipe_a(spark: SparkSession, base: str) -> DataFrame:
    """All-numeric model table of every account (imputed, flagged, encoded); stored like the master table."""
    return _stored_table(spark, base, "model_table_a", lambda: preparation.recipe_a(master_table(spark, base)))


def model_table_recipe_b(spark: SparkSession, base: str) -> DataFrame:
    """Lightly prepared table for the fitted pipeline (ids out, ages, Y/N codes, log amounts)."""
    return preparation.recipe_b(master_table(spark, base))


def stratified_split(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return split.stratified_split(read_table(spark, base, "mule_labels"), test_share, seed)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return split.class_weights(read_table(spark, base, "mule_labels"))


def _labelled_with_split(spark: SparkSession, base: str, table: DataFrame) -> DataFrame:
    parts = stratified_split(spark, base).select(ACCT, "split")
    return preparation.labelled_rows(table).join(parts, ACCT)


def _model_home(spark: SparkSession, base: str, name: str) -> str:
    """A stable folder per input folder and model, so a later scoring job finds the saved model."""
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "muletrace-models", f"{name}-{tag}")


def _model_dir(spark: SparkSession, base: str, name: str) -> str:
    """A fresh folder for a model about to be saved; ``_publish`` makes it the current one."""
    return pointers.new_version(_model_home(spark, base, name))


def _publish(spark: SparkSession, base: str, name: str, path: str) -> None:
    pointers.publish(spark, _model_home(spark, base, name), path)


def _current_model(spark: SparkSession, base: str, name: str) -> str | None:
    return pointers.current(spark, _model_home(spark, base, name))


def _feature_list(table: DataFrame) -> list[str]:
    return [c for c in preparation.feature_columns(table) if c not in FREEZE_FEATURES and c != "split"]


def _report(spark: SparkSession, scored: DataFrame, path: str) -> None:
    """Test-split AUC, average precision and per-class scores, written next to the model."""
    pairs = scored.select(F.col(LABEL).alias("label"), F.col("probability").alias("score"))
    auc = evaluation.roc_auc(pairs).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    ap = evaluation.average_precision(pairs).select(F.lit("average_precision").alias("metric"),
                                                    F.col("average_precision").alias("value"))
    rows = evaluation.classification_report(pairs).select(
        F.explode(
            F.array(
                *[F.struct(F.concat(F.col("row_label"), F.lit(f"_{m}")).alias("metric"), F.col(m).alias("value"))
                  for m in ("precision", "recall", "f1")]
            )
        ).alias("r")
    ).select("r.*")
    write_csv(auc.unionByName(ap).unionByName(rows), path, single_file=True)


def train_to(spark: SparkSession, base: str, path: str, preset: BoostingPreset = BoostingPreset()) -> DataFrame:
    """Train boosted trees with balanced class weights on recipe A, save the model at ``path`` and score the test split with it.

    The test scores, a report of them and the columns lie beside the model.
    """
    table = _labelled_with_split(spark, base, model_table_recipe_a(spark, base))
    cols = _feature_list(table)
    rows = model.assembler(cols).transform(table)
    train = model.sized_for_training(model.with_balanced_weight(rows.filter(F.col("split") == "train").select(*TRAINED_ON)))
    fitted = model.gbt(preset).fit(train)
    model.save(fitted, path)
    _save_columns(spark, path, cols)
    reloaded = GBTClassificationModel.load(path)
    test = model.scored(reloaded, rows.filter(F.col("split") == "test"))
    out = test.select(ACCT, F.col(LABEL).cast("int").alias(LABEL), "probability", "prediction")
    out = stage(out, "mule_gbt_test", path + "-test")
    _report(spark, out, path + "-report")
    train.unpersist()
    return out


def train_mule_classifier(spark: SparkSession, base: str, preset: BoostingPreset = BoostingPreset()) -> DataFrame:
    """Train the main mule classifier and make it the current one; test-split scores of the saved model."""
    path = _model_dir(spark, base, "mule_gbt")
    out = train_to(spark, base, path, preset)
    _publish(spark, base, "mule_gbt", path)
    return out


def _save_columns(spark: SparkSession, path: str, cols: list[str]) -> None:
    """Record the feature column order beside a saved model (a small CSV)."""
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "position int, column_name string")
    write_csv(df, path + "-columns", single_file=True)


def saved_columns(spark: SparkSession, path: str) -> list[str]:
    rows = spark.read.option("header", "true").csv(path + "-columns").orderBy(F.col("position").cast("int")).collect()
    return [r["column_name"] for r in rows]


def random_forest_classifier(spark: SparkSession, base: str, preset: ForestPreset = ForestPreset()) -> DataFrame:
    table = _labelled_with_split(spark, base, model_table_recipe_a(spark, base))
    cols = _feature_list(table)
    rows = model.assembler(cols).transform(table)
    train = model.sized_for_training(model.with_balanced_weight(rows.filter(F.col("split") == "train").select(*TRAINED_ON)))
    fitted = model.forest(preset).fit(train)
    path = model.save(fitted, _model_dir(spark, base, "mule_forest"))
    _publish(spark, base, "mule_forest", path)
    test = model.scored(RandomForestClassificationModel.load(path), rows.filter(F.col("split") == "test"))
    train.unpersist()
    return test.select(ACCT, F.col(LABEL).cast("int").alias(LABEL), "probability", "prediction")


def _training_rows(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    table = _labelled_with_split(spark, base, model_table_recipe_a(spark, base))
    cols = _feature_list(table)
    train = table.filter(F.col("split") == "train").select(ACCT, LABEL, *cols)
    return stage(train, "training_rows", new_work_path(spark, "training_rows")), cols


def smote_oversample(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training split of recipe A balanced with synthetic mule rows (SMOTE, k nearest mules)."""
    train, cols = _training_rows(spark, base)
    return resample.smote(train, ACCT, LABEL, cols, k=k, seed=seed)


def tomek_link_removal(spark: SparkSession, base: str) -> DataFrame:
    """Training split of recipe A without the rows of opposite-class mutual nearest-neighbour pairs."""
    train, cols = _training_rows(spark, base)
    return resample.remove_tomek_links(train, ACCT, LABEL, cols)


def scores_from(spark: SparkSession, base: str, path: str) -> DataFrame:
    """``probability`` and ``is_mule`` (0 or 1) of every account on the scoring list, by the model saved at ``path``."""
    table = model_table_recipe_a(spark, base)
    scoring = read_table(spark, base, "scoring_accounts", [ACCT])
    rows = model.assembler(saved_columns(spark, path)).transform(scoring.join(table, ACCT, "left"))
    return model.scored(GBTClassificationModel.load(path), rows).select(
        ACCT, F.coalesce(F.col("probability"), F.lit(0.0)).alias("probability"), F.col("prediction").alias(LABEL)
    )


def score_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Score the scoring list with the saved boosted-tree model (trained first when absent)."""
    if _current_model(spark, base, "mule_gbt") is None:
        train_mule_classifier(spark, base)
    out = scores_from(spark, base, _current_model(spark, base, "mule_gbt"))
    write_csv(out.select(ACCT, LABEL, "probability"), new_work_path(spark, "predictions"))
    return out


def early_stopped_boosting(spark: SparkSession, base: str, preset: BoostingPreset = BoostingPreset()) -> DataFrame:
    """Validation log loss of every boosting round up to the stop; the model of the best round is saved.

    The training split is split again (stratified, another seed) into fit and
    validation parts.
    """
    table = _labelled_with_split(spark, base, model_table_recipe_a(spark, base))
    cols = _feature_list(table)
    train_part = table.filter(F.col("split") == "train").drop("split")
    inner = split.stratified_split(train_part.select(ACCT, LABEL), 0.2, preset.seed + 1).select(ACCT, "split")
    rows = model.assembler(cols).transform(train_part.join(inner, ACCT))
    fit = model.sized_for_training(model.with_balanced_weight(rows.filter(F.col("split") == "train").select(*TRAINED_ON)))
    valid = model.sized_for_training(model.with_balanced_weight(rows.filter(F.col("split") == "test").select(*TRAINED_ON)))
    kept, losses = model.boosted_until_worse(fit, valid, preset)
    _publish(spark, base, "mule_gbt_early", model.save(kept, _model_dir(spark, base, "mule_gbt_early")))
    fit.unpersist()
    valid.unpersist()
    out = spark.createDataFrame(list(enumerate(losses, 1)), "round int, validation_loss double")
    return out.withColumn("is_best", F.col("round") == kept.getNumTrees)


def train_prepared_model(spark: SparkSession, base: str, preset: BoostingPreset = BoostingPreset(),
                         rounds: int = 1000, learning_rate: float = 0.03) -> DataFrame:
    """One saved pipeline that imputes, encodes and boosts from recipe B columns."""
    table = _labelled_with_split(spark, base, model_table_recipe_b(spark, base))
    cats = preparation.categorical_columns(table, ("split",))
    nums = [c for c in preparation.numeric_columns(table, ("split",))]
    train = model.sized_for_training(model.with_ratio_weight(table.filter(F.col("split") == "train")))
    pipe = model.fit_prepared(train, nums, cats, preset, rounds, learning_rate)
    path = model.save(pipe, _model_dir(spark, base, "mule_pipeline"))
    _publish(spark, base, "mule_pipeline", path)
    reloaded = model.load_pipeline(path)
    test = model.scored(reloaded, table.filter(F.col("split") == "test"))
    train.unpersist()
    return test.select(ACCT, F.col(LABEL).cast("int").alias(LABEL), "probability", "prediction")


def score_prepared_model(spark: SparkSession, base: str) -> DataFrame:
    """Score the scoring list with the saved one-object model (trained first when absent) and write its submission file."""
    if _current_model(spark, base, "mule_pipeline") is None:
        train_prepared_model(spark, base)
    fitted = model.load_pipeline(_current_model(spark, base, "mule_pipeline"))
    scoring = read_table(spark, base, "scoring_accounts", [ACCT])
    rows = scoring.join(model_table_recipe_b(spark, base), ACCT, "left")
    out = model.scored(fitted, model.aligned(fitted, rows, (ACCT,))).select(ACCT, F.col("probability").alias(LABEL))
    out = stage(out, "prepared_scores", new_work_path(spark, "prepared_scores"))
    empty = F.lit(None).cast("string")
    write_csv(out.select(ACCT, LABEL, empty.alias("suspicious_start"), empty.alias("suspicious_end")), new_work_path(spark, "prepared_submission"))
    return out


def mule_case_report(spark: SparkSession, base: str) -> DataFrame:
    """Investigator report per flagged account, from the detection windows and account sources."""
    from muletrace.plans import jobs

    windows = jobs.suspicious_windows_robust(spark, base).filter(F.col("suspicious_start").isNotNull())
    best = windows.groupBy(ACCT).agg(
        F.max_by(
            F.struct("is_mule", "suspicious_start", "suspicious_end", "suspicious_months", "peak_zscore", "confidence"),
            F.struct(F.col("is_mule"), -F.unix_micros(F.col("suspicious_start").cast("timestamp"))),
        ).alias("w")
    ).select(ACCT, "w.*")
    dim = features.account_dimension(spark, base).select(ACCT, "branch_code", "branch_state", "scheme_code")
    links = read_table(spark, base, "account_holders")
    v = features.valid(spark, base)
    ve = features.valid_enriched(spark, base)
    from muletrace.operators import lifetime

    life = (
        lifetime.activity_counts(v).select(ACCT, "total_transactions")
        .join(lifetime.rapid_passthrough(v), ACCT, "left")
        .join(lifetime.ip_concentration(ve).select(ACCT, "unique_ip_count"), ACCT, "left")
    )
    flagged = best.select(ACCT)
    return (
        best.join(dim, ACCT, "left")
        .join(dimensions.customer_counts(links.join(flagged, ACCT, "left_semi")), ACCT, "left")
        .join(life.join(flagged, ACCT, "left_semi"), ACCT, "left")
        .withColumn("customers", F.coalesce(F.col("customers"), F.lit(0)).cast("long"))
        .select(ACCT, "is_mule", "suspicious_start", "suspicious_end", "suspicious_months", "peak_zscore", "confidence",
                "branch_code", "branch_state", "scheme_code", "customers", "total_transactions",
                "rapid_passthrough_count", "unique_ip_count")
        .orderBy(F.desc_nulls_last("peak_zscore"), ACCT)
    )
