from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from wayfare.session import TASK_INPUT, configure, shuffles_freed


def shuffle_files(spark) -> set[str]:
    """Shuffle data on the disks of a local session."""
    root = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    return {str(p) for folder in root.split(",") for p in Path(folder).glob("blockmgr-*/*/shuffle_*.data")}


def test_a_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    with shuffles_freed(spark):
        kept = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert kept.count() == 7


def test_freeing_shuffles_ends_with_the_block(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with shuffles_freed(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == before


def test_tasks_take_little_input_unless_told_otherwise(spark):
    before = {name: spark.conf.get(name, None) for name in TASK_INPUT}
    files, shuffled = TASK_INPUT
    try:
        spark.conf.unset(files)
        spark.conf.set(shuffled, "3m")
        configure(spark)
        assert spark.conf.get(files) == "32m"
        assert spark.conf.get(shuffled) == "3m"
        spark.conf.unset(shuffled)
        configure(spark)
        assert spark.conf.get(shuffled) == "8m"
    finally:
        for name, size in before.items():
            if size is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, size)
