"""Choose features by what each tells about the label beyond those already chosen.

All mutual information comes from one aggregation: counts of value pairs give the
joint entropy of every two columns, and a column paired with itself its own.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.features import LAYOUT_A, feature_table
from wayfare.operators.sampling import split
from wayfare.plans.prepare import select_rows, signup_dictionary, signups
from wayfare.session import run_dir

MEASURED = ["account_created_ms", "first_active", "first_booking_ms", "age"]
#: Slices that the distinct values of a column are ranked in.
SLICES = 200
#: Scores this close are equal.
TIE = 1e-9


def equal_parts(rows: DataFrame, columns: list[str], parts: int = 10) -> dict[str, Column]:
    """Per column, the whole part of ``parts`` * smaller / all: which share of the rows lies below a value.

    Values are counted, ranked within slices of their range, and the slices
    added up, so no task sorts a whole column. Only the values at which a new
    part begins reach the driver. ``columns`` hold no nulls.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns)))
    counts = rows.select(values.alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    bounds = counts.groupBy("name").agg(F.percentile_approx("value", [k / SLICES for k in range(1, SLICES)], 10 * SLICES).alias("bounds"))
    sliced = counts.join(bounds, "name").select("name", "value", "n", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("slice"))
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("name", "slice").agg(F.sum("n").alias("size"))
    sums = sums.select("name", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("name")).alias("total"))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("name", "slice").orderBy("value"))
    ranked = sliced.join(sums, ["name", "slice"]).withColumn("up_to", up_to)
    part = F.floor(parts * F.col("up_to") / F.col("total"))
    cuts = ranked.where(part > F.floor(parts * (F.col("up_to") - F.col("n")) / F.col("total"))).select("name", "value", part.alias("part")).collect()
    return {c: F.greatest(F.lit(0), F.lit(0), *(F.when(F.col(c) > r.value, r.part) for r in cuts if r.name == c)).cast("double") for c in columns}


def mutual_information(rows: DataFrame, columns: list[str]) -> dict[tuple[str, str], float]:
    """Mutual information in bits of every two of ``columns``, whose values are categories."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cells = F.array(*(F.struct(F.lit(k).alias("pair"), F.col(columns[a]).alias("x"), F.col(columns[b]).alias("y")) for k, (a, b) in enumerate(pairs)))
    counts = rows.select(F.explode(cells).alias("c")).groupBy("c.pair", "c.x", "c.y").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of columns.
    sums = counts.groupBy("pair").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log2("n")).alias("weighted")).collect()
    entropy = {pairs[r.pair]: log2(r.total) - r.weighted / r.total for r in sums}
    return {
        (columns[i], columns[j]): entropy[a, a] + entropy[b, b] - entropy[a, b]
        for a, b in entropy
        for i, j in {(a, b), (b, a)}
    }


def ranked_features(information: dict[tuple[str, str], float], features: list[str], label: str = "label") -> list[tuple[int, str, float, float]]:
    """(rank, feature, relevance, redundancy): each next feature has the highest
    information about the label minus its mean information about those before it.
    Ties go to the first name by code point."""
    chosen: list[tuple[int, str, float, float]] = []
    left = sorted(features)
    while left:
        redundancy = {f: sum(information[f, c[1]] for c in chosen) / max(len(chosen), 1) for f in left}
        score = {f: information[f, label] - redundancy[f] for f in left}
        best = max(score.values())
        name = next(f for f in left if score[f] >= best - TIE)
        chosen.append((len(chosen) + 1, name, information[name, label], redundancy[name]))
        left.remove(name)
    return chosen


def select_signup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 layout-A features, ranked on the training side of the cleaned sign-ups."""
    dictionary = signup_dictionary(spark, tables_dir, "select_signup_features")
    path = f"{run_dir(spark, 'select_signup_features', tables_dir)}/training"
    split(feature_table(select_rows(signups(spark, tables_dir)), dictionary.table, LAYOUT_A))[0].write.parquet(path)
    rows = spark.read.parquet(path)
    information = mutual_information(rows.withColumns(equal_parts(rows, MEASURED)), [*LAYOUT_A.features, "label"])
    found = ranked_features(information, LAYOUT_A.features) if information else []
    return spark.createDataFrame(found, "rank int, feature string, relevance double, redundancy double")
