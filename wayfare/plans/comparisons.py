"""Comparisons of learners and of cleaning rules on shared rows and splits."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.rules import age_in_range, holds, signup_rules
from wayfare.functions.vectors import dense_array
from wayfare.operators.cleaning import clean
from wayfare.operators.features import LAYOUT_A, LAYOUT_B, feature_table, with_label_classes
from wayfare.operators.sampling import with_side
from wayfare.plans.destination import PRESETS, fit, score
from wayfare.plans.evaluation import metrics
from wayfare.plans.models import fit_tree
from wayfare.plans.prepare import build_examples, select_rows, signup_dictionary, signups
from wayfare.session import run_dir

COMPARED = {"tree": "tree", "forest": "forest", "logistic": "logistic", "svm": "svm", "perceptron": "mlp"}


def impute_age(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Replace ages that are missing, NaN or out of range by the exact median of
    ``known`` rows of the same gender, or of all of them; adds ``test_age``,
    'valid' or 'imputed'."""
    medians = known.groupBy(F.col("gender").alias("_gender")).agg(F.median("age").alias("_median"))
    overall = known.agg(F.median("age")).scalar()
    valid = holds(age_in_range(F.col("age")))
    joined = rows.join(medians, F.col("gender").eqNullSafe(F.col("_gender")), "left")
    joined = joined.withColumn("test_age", F.when(valid, "valid").otherwise("imputed"))
    return joined.withColumn("age", F.when(valid, F.col("age")).otherwise(F.coalesce("_median", overall))).drop("_gender", "_median")


def age_imputed_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the age rule costs: test accuracy of the depth-4 tree trained on rows
    with a valid age ('drop') and on all rows, ages imputed ('impute')."""
    dictionary = signup_dictionary(spark, tables_dir, "age_imputed_tree")
    raw = signups(spark, tables_dir)
    kept = with_side(clean(raw, [rule for rule in signup_rules() if rule.name != "age"]))
    filled = impute_age(kept, with_side(clean(raw)).where("side = 'train'"))
    table = feature_table(filled, dictionary.table, LAYOUT_A, keep=["side", "test_age"])
    packed = table.select("label", "side", "test_age", array_to_vector(dense_array(LAYOUT_A.features)).alias("features"))
    path = f"{run_dir(spark, 'age_imputed_tree', tables_dir)}/examples"
    packed.write.parquet(path)
    examples = with_label_classes(spark.read.parquet(path), dictionary.num_classes())
    train, test = (examples.where(F.col("side") == side) for side in ("train", "test"))
    out = None
    for rule, rows in (("drop", train.where("test_age = 'valid'")), ("impute", train)):
        scored = metrics(fit_tree(rows).transform(test), ["test_age"])
        part = scored.select(F.lit(rule).alias("age_rule"), "test_age", "rows", "accuracy").checkpoint()
        out = part if out is None else out.union(part)
    return out


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All learners on the same scaled rows and split, ranked by test accuracy
    beside 'majority', which always answers the commonest training label."""
    dictionary = signup_dictionary(spark, tables_dir, "classifier_comparison")
    path = f"{run_dir(spark, 'classifier_comparison', tables_dir)}/bounds"
    rows = select_rows(signups(spark, tables_dir), exclude_ndf=True)
    examples = build_examples(rows, dictionary, LAYOUT_B, scale=True, weight=0.7, bounds_path=path, fit_on="train")
    try:
        commonest = examples.train.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1).select("label").scalar()
        parts = [_per_side("majority", examples.frame.select("side", "label", commonest.alias("prediction")))]
        for name, preset in COMPARED.items():
            model = fit(PRESETS[preset].kind, examples, dict(PRESETS[preset].params))
            parts.append(_per_side(name, score(model, examples.frame)))
    finally:
        examples.release()
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    # One row per model.
    rank = F.row_number().over(Window.orderBy(F.desc("test_accuracy"), "model"))
    return out.select("model", rank.alias("rank"), "train_rows", "test_rows", "train_accuracy", "test_accuracy")


def _per_side(name: str, scored: DataFrame) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("double")
    sides = [(side, F.col("side") == side) for side in ("train", "test")]
    return scored.agg(
        *(F.count(F.when(here, 1)).alias(f"{side}_rows") for side, here in sides),
        *(F.avg(F.when(here, hit)).alias(f"{side}_accuracy") for side, here in sides),
    ).select(F.lit(name).alias("model"), "*").checkpoint()
