"""Hyper-parameter search over decision trees on one fixed split."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.features import LAYOUT_B
from wayfare.plans.prepare import build_examples, select_rows, signup_dictionary, signups
from wayfare.session import run_dir


def grid_search(train: DataFrame, test: DataFrame, impurities=("gini", "entropy"), depths=(1, 20), bins=(20, 300), seed: int = 42) -> DataFrame:
    """Fit one tree per parameter combination and rank them by accuracy on
    the same held-out rows (rank 1 = best; ties by impurity, depth, bins).

    Every combination is a fit of its own over the training rows, which the
    caller should have cached. Each model's accuracy is one aggregation over the held-out rows.
    """
    dt = DecisionTreeClassifier(seed=seed)
    grid = (
        ParamGridBuilder()
        .addGrid(dt.impurity, list(impurities))
        .addGrid(dt.maxDepth, list(depths))
        .addGrid(dt.maxBins, list(bins))
        .build()
    )
    results = []
    for index, model in dt.fitMultiple(train, grid):
        params = grid[index]
        acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        results.append((params[dt.impurity], int(params[dt.maxDepth]), int(params[dt.maxBins]), acc))
    spark = train.sparkSession
    table = spark.createDataFrame(results, "impurity string, max_depth int, max_bins int, accuracy double")
    # One row per combination: eight rows ranked in a single window.
    order = Window.orderBy(F.col("accuracy").desc_nulls_last(), "impurity", "max_depth", "max_bins")
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


def tree_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight trees over impurity x depth {1, 20} x bins {20, 300} on scaled
    layout B without NDF, 70/30 split, ranked by held-out accuracy."""
    job = "tree_grid_search"
    dictionary = signup_dictionary(spark, tables_dir, job)
    rows = select_rows(signups(spark, tables_dir), exclude_ndf=True)
    ex = build_examples(rows, dictionary, LAYOUT_B, scale=True, weight=0.7,
                        bounds_path=f"{run_dir(spark, job, tables_dir)}/bounds")
    try:
        return grid_search(ex.train, ex.test).checkpoint(eager=True)
    finally:
        ex.release()
