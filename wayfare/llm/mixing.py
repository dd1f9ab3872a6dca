"""Mix sources to target weights by temperature.

A source's weight is its share of the tokens to the power of an exponent between
0 (all sources alike) and 1 (as they are). The exponent is narrowed down to meet
a target entropy or a limit on repetition. Weights become passes over permuted
blocks of each source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks of a source. Budgets are met to half a block.
BLOCKS = 256
#: Rows of the block plan up to which it is sent to all tasks; beyond, it is joined.
SMALL_PLAN = 100_000


def find_exponent(totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent that meets a target, from (source, tokens) with tokens above 0.

    Args:
        max_repeats: the flattest mix in which no source is read more often
            than this while the largest one is read once.
        entropy: the mix whose weights have this entropy in bits, or the
            nearest to it.

    Each step measures 15 exponents in one aggregation, so that sources are
    never gathered.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        tries = [low + (high - low) * k / 16 for k in range(1, 16)]
        share = F.col("tokens") / F.col("most")
        sums = [F.sum(x) for a in tries for x in (F.pow(share, F.lit(a)), F.pow(share, F.lit(a)) * F.log2(share))]
        row = totals.crossJoin(totals.agg(F.max("tokens").alias("most"))).agg(F.min(share), *sums).first()
        if row[0] is None:
            return 1.0
        if max_repeats is not None:
            # Repetition falls as the exponent rises.
            high_enough = [row[0] ** (a - 1) <= max_repeats for a in tries]
        else:
            # So does entropy: log Z - a * sum(w * log share).
            high_enough = [math.log2(row[1 + 2 * k]) - a * row[2 + 2 * k] / row[1 + 2 * k] <= entropy for k, a in enumerate(tries)]
        k = high_enough.index(True) if True in high_enough else 15
        low, high = low + (high - low) * k / 16, low + (high - low) * (k + 1) / 16
    return high


def mix_sources(documents: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Documents repeated so that sources have their target weights.

    Args:
        documents: needs doc_id, source and text. A null source is a source of
            its own; a null text has no tokens.
        max_repeats, entropy: see find_exponent; entropy goes first.
        seed: of the permutations.

    The token budget is what reads the largest source once, so every document
    occurs at least once. Returns the rows with n_tokens (words), repeat (from
    0) and position, between 0 and 1: any first part of the rows by position
    has about the target mix. These replace input columns of the same name. An
    empty table gives an empty one; repeated rows count as more documents.
    """
    made = ("n_tokens", "repeat", "position")
    documents = documents.drop(*made)
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).cast("int")
    counted = documents.withColumns({"n_tokens": tokens, "_block": block})
    blocks = counted.groupBy("source", "_block").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(totals.where("tokens > 0"), None if entropy is not None else max_repeats, entropy)

    most = blocks.groupBy("source").agg(F.sum("tokens").alias("t")).agg(F.greatest(F.max("t"), F.lit(1)).alias("most"))
    source = Window.partitionBy("source")
    total = F.greatest(F.sum("tokens").over(source), F.lit(1))
    passes = F.when(F.sum("tokens").over(source) > 0, F.pow(F.col("most") / total, F.lit(1 - exponent))).otherwise(1.0)
    plan = blocks.crossJoin(most).select("source", "_block", "tokens", total.alias("total"), passes.alias("passes"))
    plan = plan.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
    permuted = Window.partitionBy("source", "repeat").orderBy(F.xxhash64(F.lit(seed), "repeat", "_block"), "_block")
    done = F.col("repeat") + (F.sum("tokens").over(permuted) - F.col("tokens") / 2) / F.col("total")
    plan = plan.withColumn("done", done).where((F.col("done") <= F.col("passes")) | (F.col("repeat") == 0))
    uses = F.struct("repeat", F.least(F.col("done") / F.col("passes"), F.lit(1.0)).alias("position"))
    plan = plan.groupBy(F.col("source").alias("_source"), F.col("_block").alias("_number")).agg(F.collect_list(uses).alias("_uses")).checkpoint()
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)
    met = counted.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_number")))
    return met.select(*documents.columns, "n_tokens", F.explode("_uses").alias("_use")).select(*documents.columns, "n_tokens", "_use.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents in which no source is read more than twice."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).drop("text")
