"""From raw documents to packed training sequences, in five stages.

Each stage takes all rows that the one before it kept.  `run` writes every result as Parquet
in the shared checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import mixing, near_duplicates, packing, quality, toxicity
from innkeep.llm.queries import learnable, ratings, table, tokenizer_definition
from innkeep.llm.workspace import Workspace, unused_name


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are more likely well-formed text than junk."""
    model = quality.fit_quality(docs, ratings(learnable(table(spark, sf_dir, "labels"))), grades=3)
    return docs.where(quality.at_least(quality.quality_score(docs, model), model, 1) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, learnable(table(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word runs, similarity 0.8 or more.

    The least doc_id stays.  Rows are told apart by id and text, so different texts with one id or none all count.
    """
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = near_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    groups = found.groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count(F.lit(1)).alias("n"))
    ids = keyed.select(F.col(key).alias("row"), "doc_id").distinct()
    least = F.min(F.struct("doc_id", "row", "n")).alias("least")
    kept = groups.join(ids, "row").groupBy("component_id").agg(least).select(F.col("least.row").alias(key), F.col("least.n").alias("n"))
    once = keyed.join(kept.where("n = 1"), key, "left_semi")
    repeated = keyed.join(kept.where("n > 1"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).drop(key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or skips documents so that sources reach their target shares."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("quality classifier", drop_junk),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs, work = table(spark, sf_dir, "documents"), Workspace(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage{number}")
        if number:
            work.drop(f"stage{number - 1}")
    return docs
