"""Jobs over a folder of tables: each reads whole tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import main_text, mixing, near_duplicates, packing, quality, simhash, token_links, toxicity, url_filter, vector_links, warc
from innkeep.llm.labelled import held_out
from innkeep.llm.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the tokenizer that drops white space; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document, in pieces of at most 4096 tokens, in as few sequences as possible."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_definition())


def learnable(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth."""
    return labels.where(~held_out())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, learnable(table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades: 0 for junk, 1 for well-formed but abusive text, 2 for well-formed and civil text."""
    civil = F.when(F.coalesce(F.col("toxic"), F.lit(0)) == 1, 1).otherwise(2)
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(civil).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance that it is not junk, and whether it is kept."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, ratings(learnable(table(spark, folder, "labels"))), grades=3)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    usable = quality.at_least(F.col("score"), model, 1)
    return scored.select(
        "doc_id", "held_out", "score", quality.expected_grade(F.col("score"), model).alias("expected_grade"),
        usable.alias("usable"), (usable >= 0.5).alias("kept"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text.main_text().alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and lists the records as read back from them."""
    manifest, place = warc.archive(table(spark, folder, "pages"))
    records = warc.read_archives(manifest, place)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and of an edited copy, and how many others are near.

    near_documents counts the other documents within 3 bits; it is asked for documents
    whose id is divisible by 50, against all.
    """
    pieces = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = Workspace(spark)
    prints = work.keep(simhash.edited_fingerprints(table(spark, folder, "documents"), pieces), "prints")
    asked = F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))
    near = simhash.within_radius(prints.where(asked), prints, radius=3)
    having = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    counts = near.join(having, near["match"] == having["fingerprint"]).groupBy("query").agg((F.sum("n") - 1).alias("near_documents"))
    answered = prints.where(asked).join(counts, F.col("fingerprint") == F.col("query"), "left").drop("query")
    found = answered.unionByName(prints.where(~asked).withColumn("near_documents", F.lit(None).cast("long")))
    digits = lambda c: F.lpad(F.hex(c), 16, "0")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", digits("fingerprint").alias("fingerprint"), digits("edited_fingerprint").alias("edited_fingerprint"),
        simhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        simhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "near_documents",
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    found = mixing.copies(table(spark, folder, "documents"))
    rows = found.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among those of its label with a cosine of 0.98 or more."""
    return vector_links.linked_vectors(table(spark, folder, "embeddings"), threshold=0.98)


URL_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how usual the links between their tokens are.

    `tokenizers` is the folder that holds both, by default TOKENIZER_DIR.
    """
    definitions = []
    for name in ALIGNED_FILES:
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            definitions.append(f.read())
    return token_links.token_links(table(spark, folder, "documents"), *definitions)
