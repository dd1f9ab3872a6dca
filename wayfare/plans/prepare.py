"""Shared preparation: typed sign-ups, the persisted dictionary, examples."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean, exclude_labels
from wayfare.operators.dictionary import build_dictionary, dictionary_sizes
from wayfare.operators.features import (
    LAYOUT_A,
    Layout,
    apply_bounds,
    assemble,
    feature_table,
    fit_bounds,
    to_vector,
    with_label_classes,
)
from wayfare.operators.sampling import cap_per_class, split, with_side
from wayfare.plans.evaluation import class_names
from wayfare.plans.models import spread
from wayfare.schema import ENCODED_COLUMNS, LABEL, PROSPECT_SCHEMA, SIGNUP_SCHEMA
from wayfare.session import configure, run_dir
from wayfare.sources.tables import bind_schema, read_table

log = logging.getLogger(__name__)


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``signups`` table bound to the export schema."""
    return bind_schema(read_table(spark, tables_dir, "signups"), SIGNUP_SCHEMA)


def prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bind_schema(read_table(spark, tables_dir, "prospects"), PROSPECT_SCHEMA)


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key. Rows sharing a key are copies, so any one stands;
    the copies are dropped map-side before the shuffle."""
    return df.dropDuplicates([key])


@dataclass
class Dictionary:
    """A persisted category dictionary and its per-column sizes."""

    table: DataFrame
    sizes: dict

    def num_classes(self, column: str = LABEL) -> int:
        return self.sizes[column][0]

    def names(self, column: str = LABEL) -> DataFrame:
        return class_names(self.table, column)


def persisted_dictionary(spark: SparkSession, raw: DataFrame, path: str, columns=ENCODED_COLUMNS) -> Dictionary:
    """Build the dictionary of ``raw`` (before cleaning), write it to ``path``
    and return the written table, so every later join reads the same codes."""
    build_dictionary(raw, list(columns)).write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    return Dictionary(table, dictionary_sizes(table))


def signup_dictionary(spark: SparkSession, tables_dir: str, job: str) -> Dictionary:
    configure(spark)
    return persisted_dictionary(spark, signups(spark, tables_dir), f"{run_dir(spark, job, tables_dir)}/dictionary")


@dataclass
class Examples:
    """Labelled vectors with a train/test side, cached for repeated fits."""

    frame: DataFrame
    dictionary: Dictionary
    features: list[str]

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("side") == "test")

    def release(self) -> None:
        self.frame.unpersist()


def select_rows(raw: DataFrame, exclude_ndf: bool = False, cap: int | None = None) -> DataFrame:
    rows = clean(raw)
    if exclude_ndf:
        rows = exclude_labels(rows)
    if cap is not None:
        rows = cap_per_class(rows, cap)
    return rows


def scaled(
    table: DataFrame, layout: Layout, bounds_path: str | None, weight: float, seed: int, fit_on: str = "all"
) -> DataFrame:
    """Min-max scale a feature table. The bounds are written to ``bounds_path``,
    from where new rows can be scaled alike."""
    if fit_on not in ("all", "train"):
        raise ValueError(f"bounds are fitted on all rows or on train, not on {fit_on}")
    known = table if fit_on == "all" else split(table, weight=weight, seed=seed)[0]
    bounds = fit_bounds(known, layout.features)
    if bounds_path is not None:
        bounds.write.mode("overwrite").parquet(bounds_path)
        bounds = table.sparkSession.read.parquet(bounds_path)
    return apply_bounds(table, bounds, layout.features)


def build_examples(
    rows: DataFrame,
    dictionary: Dictionary,
    layout: Layout = LAYOUT_A,
    scale: bool = False,
    weight: float = 0.8,
    seed: int = 42,
    bounds_path: str | None = None,
    fit_on: str = "all",
) -> Examples:
    """Encode, optionally min-max scale, split by key and pack into cached
    ``(id, features, label, side)`` rows. Scaling bounds come from all selected
    rows or, with ``fit_on="train"``, from the training side alone."""
    table = feature_table(rows, dictionary.table, layout)
    if scale:
        table = scaled(table, layout, bounds_path, weight, seed, fit_on)
    packed = to_vector(assemble(table, layout.features))
    frame = spread(with_side(packed, weight=weight, seed=seed), rows.count())
    frame = with_label_classes(frame, dictionary.num_classes()).persist(StorageLevel.MEMORY_AND_DISK)
    return Examples(frame, dictionary, layout.features)
