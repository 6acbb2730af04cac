"""Stacked, calibrated adoption scores for every horizon.

Per horizon, training rows with that label are split into label-stratified folds; the
boosted learners are cross-fitted to give out-of-fold probabilities; a balanced logistic
meta-model stacks them; its margin is calibrated (isotonic for ``base`` and ``session``,
sigmoid for ``geo``); the learners are refitted on all training rows and score the rows to
predict.  ``Target_h_LogLoss`` is the calibrated probability and ``Target_h_AUC`` the
learners' mean average rank over the scored rows divided by its largest value, both
clipped to ``[1e-6, 1 - 1e-6]``.  Horizons are independent.

Learners have 1,200 to 2,000 trees, so a stack takes hours; ``max_trees`` caps them for a trial.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import HORIZONS, LABELS, label_column
from ..functions.numeric import clip
from ..operators import calibration, learners
from ..operators.metrics import log_loss, roc_auc_and_ap
from ..operators.ranking import average_rank, stratified_folds
from ..session import checkpoint, run_folder
from ..sources.csv_files import write_csv
from ..sources.tables import TEMPLATE_COLUMNS, TEMPLATE_SCHEMA, read_table
from . import recipes
from .template import require_columns, require_no_problems, template_columns, template_problems

log = logging.getLogger(__name__)

#: None fits every learner with its full number of trees.
DEFAULT_MAX_TREES = None
FOLDS = 7
SEED = 42
EPS = 1e-6


def _features(spark: SparkSession, data_dir: str, recipe: str):
    feats = recipes.feature_matrix(spark, data_dir, recipe)
    cols = recipes.feature_columns(feats)
    if recipe in ("session", "lifetime"):
        from .attendance import history_coverage_report
        for r in history_coverage_report(spark, data_dir).collect():
            log.info("session coverage %s: %s of %s rows match a history session", r["split"], r["with_session"], r["rows"])
    assembled = checkpoint(learners.assemble(feats, cols).select("ID", "split", *LABELS, "features"))
    return assembled, cols


def _horizon_rows(assembled: DataFrame, horizon: str, folds: int, seed: int) -> DataFrame:
    label = label_column(horizon)
    rows = assembled.where((F.col("split") == "train") & F.col(label).isNotNull()).select("ID", label, "features")
    return stratified_folds(rows, "ID", [label], folds, seed)


def _per_horizon(fn) -> dict:
    """``{h: fn(h)}`` with the independent horizons run concurrently (fits are seeded, so results do not change)."""
    with ThreadPoolExecutor(max_workers=len(HORIZONS)) as pool:
        return dict(zip(HORIZONS, pool.map(fn, HORIZONS)))


def _oof_all(assembled: DataFrame, max_trees, folds: int, seed: int) -> dict[str, DataFrame]:
    def one(h: str) -> DataFrame:
        data = _horizon_rows(assembled, h, folds, seed)
        return checkpoint(learners.out_of_fold(data, label_column(h), learners.presets(max_trees), folds))
    return _per_horizon(one)


def boosted_oof_scores(spark: SparkSession, data_dir: str, max_trees: int | None = DEFAULT_MAX_TREES,
                       folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Out-of-fold probabilities ``p0..p4`` of the five learners per (ID, horizon) on the base features."""
    assembled, _ = _features(spark, data_dir, "base")
    oof = _oof_all(assembled, max_trees, folds, seed)
    parts = [df.select("ID", F.lit(h).alias("horizon"), F.col("fold").cast("int"),
                       F.col(label_column(h)).cast("int").alias("label"), *[f"p{i}" for i in range(5)])
             for h, df in oof.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stacked_meta_scores(spark: SparkSession, data_dir: str, max_trees: int | None = DEFAULT_MAX_TREES,
                        folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Meta-model margin and probability per (ID, horizon) over the out-of-fold probabilities."""
    assembled, _ = _features(spark, data_dir, "base")
    parts = []
    for h, oof in _oof_all(assembled, max_trees, folds, seed).items():
        meta = learners.fit_meta(oof, label_column(h), 5)
        parts.append(learners.meta_scores(meta, oof, 5).select("ID", F.lit(h).alias("horizon"), "margin", "prob"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cross_fold_learner_metrics(spark: SparkSession, data_dir: str, max_trees: int | None = DEFAULT_MAX_TREES,
                               folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Out-of-fold log loss and ROC AUC per horizon and learner, plus the in-sample meta and calibrated scores."""
    assembled, _ = _features(spark, data_dir, "base")
    rows = []
    for h, oof in _oof_all(assembled, max_trees, folds, seed).items():
        label = label_column(h)
        meta = learners.fit_meta(oof, label, 5)
        scored = learners.meta_scores(meta, oof, 5)
        iso = IsotonicRegression(featuresCol="margin", labelCol="_y").fit(scored.withColumn("_y", F.col(label).cast("double")))
        scored = iso.transform(scored).withColumnRenamed("prediction", "calibrated")
        scored = checkpoint(scored)
        n = scored.count()
        for name, col in [(str(i), f"p{i}") for i in range(5)] + [("meta", "prob"), ("calibrated", "calibrated")]:
            auc = roc_auc_and_ap(scored.select(label, col), label, col).collect()[0]["roc_auc"]
            rows.append((h, name, n, float(spark.range(1).select(log_loss(scored, label, col)).collect()[0][0]),
                         None if auc is None else float(auc)))
    return spark.createDataFrame(rows, "horizon string, learner string, rows bigint, log_loss double, roc_auc double")


def _refit_scores(assembled: DataFrame, h: str, max_trees) -> DataFrame:
    label = label_column(h)
    train = assembled.where((F.col("split") == "train") & F.col(label).isNotNull())
    test = assembled.where(F.col("split") == "test").select("ID", "features")
    ratio = learners.ratio_weight(train, label)
    chosen = learners.presets(max_trees)
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        models = list(pool.map(lambda p: learners.fit_boosted(train, label, p, ratio), chosen))
    for i, model in enumerate(models):
        test = learners.positive_probability(model, test, f"p{i}")
    return checkpoint(test.drop("features"))


def rank_blend(scores: DataFrame, n_learners: int = 5, id_col: str = "ID") -> DataFrame:
    """Mean of the learners' average ranks over the batch divided by its largest value, clipped."""
    ranked = scores
    for i in range(n_learners):
        ranked = average_rank(ranked, f"p{i}", f"_r{i}")
    mean = sum(F.col(f"_r{i}") for i in range(n_learners)) / float(n_learners)
    ranked = ranked.withColumn("_mr", mean)
    top = ranked.select(F.max("_mr")).scalar()
    return ranked.select(id_col, clip(F.col("_mr") / top, EPS, 1 - EPS).alias("blend"))


def learner_rank_blend(spark: SparkSession, data_dir: str, max_trees: int | None = DEFAULT_MAX_TREES) -> DataFrame:
    """Rank blend of the five refitted learners over the test rows, per horizon."""
    assembled, _ = _features(spark, data_dir, "base")
    refits = _per_horizon(lambda h: _refit_scores(assembled, h, max_trees))
    parts = [rank_blend(refits[h]).select("ID", F.lit(h).alias("horizon"), "blend") for h in HORIZONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def predict(spark: SparkSession, data_dir: str, recipe: str, calibrator: str, max_trees: int | None = DEFAULT_MAX_TREES,
            folds: int = FOLDS, seed: int = SEED, out_path: str | None = None) -> DataFrame:
    """Full stack for one recipe; writes the predictions as headered CSV and returns them."""
    expected = template_columns(spark, data_dir)
    require_columns(expected)
    template = read_table(spark, data_dir, "submission_template")
    require_no_problems(template_problems(template, read_table(spark, data_dir, "test_attendance")))
    assembled, _ = _features(spark, data_dir, recipe)
    def one(h: str) -> DataFrame:
        label = label_column(h)
        data = _horizon_rows(assembled, h, folds, seed)
        oof = checkpoint(learners.out_of_fold(data, label, learners.presets(max_trees), folds))
        meta = learners.fit_meta(oof, label, 5)
        in_sample = learners.meta_scores(meta, oof, 5)
        test = learners.meta_scores(meta, _refit_scores(assembled, h, max_trees), 5)
        if calibrator == "isotonic":
            iso = IsotonicRegression(featuresCol="margin", labelCol="_y").fit(
                in_sample.withColumn("_y", F.col(label).cast("double")))
            test = iso.transform(test).withColumnRenamed("prediction", "_cal")
        else:
            model, _ = calibration.fit_platt(in_sample, "margin", label)
            a, b = float(model.coefficients[0]), float(model.intercept)
            test = test.withColumn("_cal", 1.0 / (1.0 + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b)))))
        blend = rank_blend(test)
        h_scores = test.select("ID", clip(F.col("_cal"), EPS, 1 - EPS).alias(f"Target_{h}_LogLoss")).join(
            blend.select("ID", F.col("blend").alias(f"Target_{h}_AUC")), "ID")
        return checkpoint(h_scores)

    preds = template.select("ID")
    for h, h_scores in _per_horizon(one).items():
        preds = preds.join(h_scores, "ID", "left")
    out = preds.select(*TEMPLATE_COLUMNS)
    require_columns(out.columns, expected)
    path = out_path or run_folder(spark, f"{recipe}-predictions")
    write_csv(out, path)
    return spark.read.option("header", True).schema(TEMPLATE_SCHEMA).csv(path)


def base_stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base recipe with isotonic calibration."""
    return predict(spark, data_dir, "base", "isotonic")


def geo_stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic recipe with sigmoid calibration."""
    return predict(spark, data_dir, "geo", "sigmoid")


def session_stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session recipe with isotonic calibration."""
    return predict(spark, data_dir, "session", "isotonic")
