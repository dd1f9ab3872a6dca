"""Multiclass learners and scoring, all distributed ``pyspark.ml`` jobs.

Inputs are DataFrames with a ``features`` vector and a ``label`` double whose
metadata names the class count (see ``operators.features.with_label_classes``).
Every learner takes a seed, so a fixed seed and input give the same model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.vectors import argmax, first_positive

SEED = 42

#: Rows worth a partition of their own while cores are free, and the most in one.
FEW_ROWS, MANY_ROWS = 5_000, 500_000


def spread(rows: DataFrame, count: int, key: str = "id") -> DataFrame:
    """Training rows in about one partition per core, whatever came before.

    Tree learners keep statistics of every tree node once per partition, and
    gradient learners run a task per partition and step. So the number of
    partitions follows the cores, and the ``count`` of rows only where one
    partition would hold too many. Rows are dealt and sorted by ``key``, which
    makes the draws of a seeded learner repeatable.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(min(cores, count // FEW_ROWS + 1), count // MANY_ROWS + 1)
    return rows.repartition(parts, key).sortWithinPartitions(key)


def fit_tree(train: DataFrame, impurity: str = "gini", max_depth: int = 4, max_bins: int = 100, seed: int = SEED):
    return DecisionTreeClassifier(
        impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed
    ).fit(train)


def forest(num_trees: int = 64, max_depth: int = 12, max_bins: int = 128, seed: int = SEED) -> RandomForestClassifier:
    """A random forest learner that remembers the node each row has reached in
    each tree. Otherwise every pass over the rows takes them down all trees from
    the root again, which costs most of the time on deep trees. The model is the
    same either way."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini",
        featureSubsetStrategy="auto", cacheNodeIds=True, seed=seed,
    )


def fit_forest(
    train: DataFrame, num_trees: int = 64, max_depth: int = 12, max_bins: int = 128, seed: int = SEED
):
    return forest(num_trees, max_depth, max_bins, seed).fit(train)


def fit_logistic(train: DataFrame, max_iter: int = 100):
    """Multinomial logistic regression by L-BFGS, no intercept, no penalty."""
    return LogisticRegression(
        family="multinomial", fitIntercept=False, regParam=0.0, elasticNetParam=0.0, maxIter=max_iter
    ).fit(train)


def fit_mlp(train: DataFrame, layers: list[int], block_size: int = 256, max_iter: int = 256, seed: int = SEED):
    return MultilayerPerceptronClassifier(
        layers=layers, blockSize=block_size, maxIter=max_iter, seed=seed
    ).fit(train)


@dataclass
class OneVsRestSvm:
    """One binary linear SVM per class seen in training.

    Classes without training rows get no model and never win: their score
    is minus infinity. ``vote="margin"`` takes the class with the highest
    margin (lowest code on ties); ``vote="hard"`` the lowest class whose
    margin is positive, else class 0.
    """

    models: dict[int, object]
    num_classes: int

    def transform(self, df: DataFrame, vote: str = "margin") -> DataFrame:
        out = df
        for code, model in sorted(self.models.items()):
            model = model.copy()
            model.setRawPredictionCol(f"_raw_{code}").setPredictionCol(f"_pred_{code}")
            out = model.transform(out).withColumn(
                f"_margin_{code}", vector_to_array(F.col(f"_raw_{code}"))[1]
            ).drop(f"_raw_{code}", f"_pred_{code}")
        margins = F.array(
            *[
                F.col(f"_margin_{c}") if c in self.models else F.lit(float("-inf"))
                for c in range(self.num_classes)
            ]
        )
        pick = argmax(margins) if vote == "margin" else first_positive(margins, 0)
        return out.withColumn("prediction", pick.cast("double")).drop(
            *[f"_margin_{c}" for c in self.models]
        )


def fit_svm_ovr(
    train: DataFrame, num_classes: int, classes: list[int], reg_param: float = 0.01,
    max_iter: int = 100, parallelism: int | None = None,
) -> OneVsRestSvm:
    """Fit the per-class SVMs concurrently from a small thread pool.

    ``classes`` are the label codes present in training (a short list,
    bounded by the dictionary). Each fit is its own chain of distributed
    jobs over the cached training rows; an optimizer step is one small job,
    so running the classes side by side keeps the cluster busy. By default
    every class gets its own thread, up to 16.
    """
    parallelism = parallelism or min(len(classes), 16)
    def fit_one(code: int):
        binary = train.withColumn("label", F.when(F.col("label") == float(code), 1.0).otherwise(0.0))
        return code, LinearSVC(regParam=reg_param, fitIntercept=False, maxIter=max_iter).fit(binary)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = dict(pool.map(fit_one, classes))
    return OneVsRestSvm(models, num_classes)


def predict(model, df: DataFrame, key: str = "id") -> DataFrame:
    """(key, label, prediction) of the scored rows."""
    return model.transform(df).select(key, "label", "prediction")
