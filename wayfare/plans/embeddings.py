"""The classifier jobs on a second schema: vectors with integer labels."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.features import with_label_classes
from wayfare.operators.sampling import with_side
from wayfare.plans import models
from wayfare.sources.tables import read_table


def vector_examples(df: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, int]:
    """(id, features, label, side) from an array column; rows missing the
    vector or the label are dropped. Vectors of unequal length fail the job.
    Returns the rows and the class count, max label + 1."""
    rows = df.where(F.col(vector).isNotNull() & F.col(label).isNotNull())
    stats = rows.agg(F.min(F.size(vector)).alias("lo"), F.max(F.size(vector)).alias("hi"), F.max(label).alias("top")).first()
    if stats["lo"] is None:
        raise ValueError("no rows with both a vector and a label")
    if stats["lo"] != stats["hi"]:
        raise ValueError(f"vectors in {vector} have unequal lengths ({stats['lo']} to {stats['hi']})")
    examples = rows.select(
        F.col(key).alias("id"),
        array_to_vector(F.transform(F.col(vector), lambda x: x.cast("double"))).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    num_classes = int(stats["top"]) + 1
    return with_label_classes(with_side(examples, "id"), num_classes), num_classes


def tree_on_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-4 gini tree (100 bins) on the embeddings table, 80/20 keyed
    split: (actual, predicted, n) label pairs on the test side."""
    examples, _ = vector_examples(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    examples = examples.persist()
    try:
        model = models.fit_tree(examples.where(F.col("side") == "train"))
        scored = model.transform(examples.where(F.col("side") == "test"))
        out = scored.groupBy(
            F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted")
        ).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    finally:
        examples.unpersist()
    return out
