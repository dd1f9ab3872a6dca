"""Destination classifiers: train on cleaned sign-ups, score, evaluate.

Every job follows one plan: dictionary of the raw table -> cleaning (and
optional NDF removal or per-class cap) -> feature layout -> optional min-max
scaling -> keyed split -> fit -> score -> confusion counts and metrics. The
reports (confusion counts, accuracy with micro precision, recall and
F-score, rows per class) are written under the job folder's ``report/``,
returned and logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.features import LAYOUT_A, LAYOUT_B, Layout
from wayfare.plans import models
from wayfare.plans.evaluation import confusion_long, metrics
from wayfare.plans.prepare import (
    Examples,
    build_examples,
    select_rows,
    signup_dictionary,
    signups,
)
from wayfare.schema import LABEL
from wayfare.session import run_dir

log = logging.getLogger(__name__)

MLP_SMALL = [25, 25, 20]
MLP_DEEP = [256, 256, 128, 64, 64, 32]


@dataclass
class Report:
    """What a training job reports. DataFrames are small and materialised."""

    confusion: DataFrame
    metrics: DataFrame
    class_counts: DataFrame | None = None
    extras: dict = field(default_factory=dict)


def _materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Cut a small result loose from the cached inputs it came from: write
    it as a report table at ``path``, or checkpoint it when no path is given."""
    if path is None:
        return df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit(kind: str, ex: Examples, params: dict):
    train = ex.train
    if kind == "tree":
        return models.fit_tree(train, **params)
    if kind == "forest":
        return models.fit_forest(train, **params)
    if kind == "logistic":
        return models.fit_logistic(train, **params)
    if kind == "mlp":
        hidden = params.pop("hidden")
        layers = [len(ex.features), *hidden, ex.dictionary.num_classes()]
        return models.fit_mlp(train, layers=layers, **params)
    if kind == "svm":
        classes = sorted(int(r[0]) for r in train.select("label").distinct().collect())
        return models.fit_svm_ovr(train, ex.dictionary.num_classes(), classes, **params)
    raise ValueError(f"unknown model kind: {kind}")


def score(model, df: DataFrame, vote: str = "margin") -> DataFrame:
    if isinstance(model, models.OneVsRestSvm):
        return model.transform(df, vote=vote).select("id", "label", "prediction", "side")
    return model.transform(df).select("id", "label", "prediction", "side")


@dataclass(frozen=True)
class Preset:
    """One training configuration: learner, settings, rows, layout, split."""

    kind: str
    params: dict
    layout: Layout = LAYOUT_A
    exclude_ndf: bool = False
    cap: int | None = None
    scale: bool = False
    weight: float = 0.8
    score_train: bool = False


PRESETS = {
    "tree": Preset("tree", {"impurity": "gini", "max_depth": 4, "max_bins": 100}),
    "tree_capped": Preset("tree", {"impurity": "gini", "max_depth": 4, "max_bins": 100}, cap=1299),
    "forest": Preset("forest", {"num_trees": 64, "max_depth": 12, "max_bins": 128}),
    "forest_capped": Preset("forest", {"num_trees": 32, "max_depth": 24, "max_bins": 32}, cap=1299),
    "forest_scaled": Preset("forest", {"num_trees": 64, "max_depth": 12, "max_bins": 128}, LAYOUT_B,
                            exclude_ndf=True, scale=True, weight=0.7, score_train=True),
    "logistic": Preset("logistic", {"max_iter": 100}),
    "svm": Preset("svm", {"reg_param": 0.01, "max_iter": 100}),
    "mlp": Preset("mlp", {"hidden": MLP_SMALL, "block_size": 256, "max_iter": 256}, LAYOUT_B,
                  exclude_ndf=True, scale=True, weight=0.7, score_train=True),
    "mlp_deep": Preset("mlp", {"hidden": MLP_DEEP, "block_size": 100000, "max_iter": 512}, LAYOUT_B,
                       exclude_ndf=True, scale=True, weight=0.7, score_train=True),
}


def run_preset(spark: SparkSession, raw: DataFrame, preset: Preset | str, work_dir: str, seed: int = 42) -> Report:
    """Train and evaluate one preset on a raw sign-up table.

    ``raw`` has the sign-up columns (bound with ``sources.tables.bind_schema``,
    e.g. after ``read_csv``). The dictionary and scaling bounds are written
    under ``work_dir`` (a shared folder).
    """
    from wayfare.plans.prepare import persisted_dictionary
    from wayfare.session import configure

    configure(spark)
    p = PRESETS[preset] if isinstance(preset, str) else preset
    dictionary = persisted_dictionary(spark, raw, f"{work_dir}/dictionary")
    rows = select_rows(raw, exclude_ndf=p.exclude_ndf, cap=p.cap)
    extras = {}
    if p.cap is not None:
        before = select_rows(raw, exclude_ndf=p.exclude_ndf)
        extras["class_counts_before_cap"] = _materialise(
            before.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")), f"{work_dir}/report/class_counts_before_cap"
        )
    bounds_path = f"{work_dir}/bounds" if p.scale else None
    ex = build_examples(rows, dictionary, p.layout, scale=p.scale, weight=p.weight, seed=seed, bounds_path=bounds_path)
    try:
        model = fit(p.kind, ex, dict(p.params))
        if hasattr(model, "featureImportances"):
            extras["feature_importance"] = feature_importance(spark, model, p.layout.features)
        scored = score(model, ex.frame if p.score_train else ex.test)
        names = dictionary.names()
        if p.score_train:
            conf = confusion_long_by_side(scored, names)
        else:
            conf = confusion_long(scored, names)
        report = Report(
            confusion=_materialise(conf, f"{work_dir}/report/confusion"),
            metrics=_materialise(metrics(scored, ["side"] if p.score_train else None), f"{work_dir}/report/metrics"),
            class_counts=_materialise(
                ex.frame.groupBy("side", F.col("label").cast("int").alias("code")).count()
                .join(names, "code", "left"),
                f"{work_dir}/report/class_counts",
            ),
            extras=extras,
        )
    finally:
        ex.release()
    for r in report.metrics.collect():
        log.info("%s %s", work_dir, r.asDict())
    return report


def run_destination_model(spark: SparkSession, tables_dir: str, job: str, preset: str) -> Report:
    """``run_preset`` on the ``signups`` table of a table folder."""
    return run_preset(spark, signups(spark, tables_dir), preset, run_dir(spark, job, tables_dir))


def feature_importance(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """(feature, importance, rank) of a tree model; one row per layout
    feature, importances summing to 1, rank 1 the most important."""
    weights = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(features, weights), key=lambda fw: (-fw[1], features.index(fw[0])))
    rows = [(f, float(w), i + 1) for i, (f, w) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def confusion_long_by_side(scored: DataFrame, names: DataFrame) -> DataFrame:
    """(split, actual, predicted, n) for both sides of the split."""
    a = names.select(F.col("code").alias("_a"), F.col("name").alias("actual"))
    p = names.select(F.col("code").alias("_p"), F.col("name").alias("predicted"))
    counts = scored.groupBy(
        F.col("side").alias("split"),
        F.col("label").cast("int").alias("_a"),
        F.col("prediction").cast("int").alias("_p"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(a, "_a", "left").join(p, "_p", "left").select("split", "actual", "predicted", "n")


def tree_destination_report(spark: SparkSession, tables_dir: str) -> Report:
    return run_destination_model(spark, tables_dir, "tree_destination", "tree")


def tree_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-4 gini tree on layout A, 80/20 split: test confusion counts."""
    return tree_destination_report(spark, tables_dir).confusion


def tree_destination_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``tree_destination`` after capping each class at 1,299 rows."""
    return run_destination_model(spark, tables_dir, "tree_destination_capped", "tree_capped").confusion


def forest_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-tree gini forest (depth 12, 128 bins) on layout A: test confusion."""
    return run_destination_model(spark, tables_dir, "forest_destination", "forest").confusion


def forest_destination_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32-tree forest (depth 24, 32 bins) after the 1,299-row class cap."""
    return run_destination_model(spark, tables_dir, "forest_destination_capped", "forest_capped").confusion


def forest_destination_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-tree forest on scaled layout B without NDF, 70/30: confusion of
    both sides, keyed by ``split``."""
    return run_destination_model(spark, tables_dir, "forest_destination_scaled", "forest_scaled").confusion


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sign-up features drive the 64-tree destination forest: the
    importance of each of the 14 layout-A features, ranked."""
    return run_destination_model(spark, tables_dir, "forest_feature_importance", "forest").extras["feature_importance"]


def logistic_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic regression, no intercept or penalty, 100 iterations."""
    return run_destination_model(spark, tables_dir, "logistic_destination", "logistic").confusion


def svm_destination_ovr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One linear SVM per training class, highest margin wins."""
    return run_destination_model(spark, tables_dir, "svm_destination_ovr", "svm").confusion


def _mlp_accuracy(spark: SparkSession, tables_dir: str, job: str, preset: str) -> DataFrame:
    report = run_destination_model(spark, tables_dir, job, preset)
    return report.metrics.select(F.col("side").alias("split"), "rows", "accuracy")


def mlp_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """25-25-20 perceptron on scaled layout B without NDF: accuracy per side."""
    return _mlp_accuracy(spark, tables_dir, "mlp_destination", "mlp")


def mlp_destination_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hidden-layer perceptron (block 100000, 512 iterations): accuracy per side."""
    return _mlp_accuracy(spark, tables_dir, "mlp_destination_deep", "mlp_deep")


def _feature_a_examples(spark: SparkSession, tables_dir: str, job: str) -> Examples:
    dictionary = signup_dictionary(spark, tables_dir, job)
    rows = select_rows(signups(spark, tables_dir))
    return build_examples(rows, dictionary, LAYOUT_A)


def tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row test predictions (id, label, prediction) of the depth-4 tree."""
    ex = _feature_a_examples(spark, tables_dir, "tree_predictions")
    try:
        model = models.fit_tree(ex.train)
        out = _materialise(model.transform(ex.test).select("id", "label", "prediction"))
    finally:
        ex.release()
    return out


def svm_hard_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row test predictions of one-vs-rest SVMs with hard voting: the
    lowest class whose model gives a positive margin, else class 0."""
    ex = _feature_a_examples(spark, tables_dir, "svm_hard_vote")
    try:
        model = fit("svm", ex, {"reg_param": 0.01, "max_iter": 100})
        out = _materialise(model.transform(ex.test, vote="hard").select("id", "label", "prediction"))
    finally:
        ex.release()
    return out


def tree_confusion_for(spark: SparkSession, raw: DataFrame, job: str, source: str) -> DataFrame:
    """The depth-4 tree job on any table with the sign-up columns: its own raw
    dictionary, the seven cleaning rules, 80/20 keyed split, test confusion."""
    return run_preset(spark, raw, "tree", run_dir(spark, job, source)).confusion
