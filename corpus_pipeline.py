"""From a raw corpus to training pieces: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, tables folder) and works on all that the one
before it kept. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.mixing import mix_sources
from wayfare.llm.pieces import encode_documents
from wayfare.llm.quality_rules import fit_quality, judge, with_good
from wayfare.llm.simhash import near_duplicates
from wayfare.llm.substrings import remove_repeats
from wayfare.session import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and the model trained on labelled ones."""
    model = fit_quality(docs, with_good(spark.read.parquet(f"{tables}/labels.parquet")), "good")
    return judge(docs, model).where("rules.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Repeated rows become one. Rows without a doc_id stay, since nothing tells
    them apart.
    """
    copies = near_duplicates(docs, shingle=3, distance=3).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 20 or more words that an earlier one has."""
    found = remove_repeats(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated to flatten the weights of their sources; none is left out."""
    return mix_sources(docs, max_repeats=2.0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of every document; the copies that the mix made of one are cut differently."""
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return encode_documents(docs.withColumn("repeat", F.row_number().over(same))).drop("repeat")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder, each written to the checkpoint folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus/{spark.sql('select uuid()').first()[0]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
