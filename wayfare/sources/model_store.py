"""Saved models by version, and which of them is served.

Each save gets a folder of its own, and serving one adds a row to a small log. So
a reader finds either the model served before or the new one, never a half-written
one, and the models served earlier stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F


class ModelStore:
    """Models under one folder, with a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def save(self, model: PipelineModel, version: str) -> str:
        """The new folder that holds the model."""
        folder = f"{self.path}/models/{version}-{uuid.uuid4().hex}"
        model.save(folder)
        return folder

    def serve(self, version: str, folder: str) -> None:
        """Make a saved model the one that readers get."""
        last = self.served()
        row = [(last.number + 1 if last else 0, version, folder)]
        # One row is one file, which appears as a whole.
        self.spark.createDataFrame(row, "number long, version string, folder string").coalesce(1).write.mode("append").parquet(f"{self.path}/served")

    def served(self) -> Row | None:
        """The number, version and folder of the model served now."""
        try:
            return self.spark.read.parquet(f"{self.path}/served").orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def load(self) -> PipelineModel:
        """The model served now."""
        if (served := self.served()) is None:
            raise LookupError(f"no model is served from {self.path}")
        return PipelineModel.load(served.folder)
