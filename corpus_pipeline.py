"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which is written as Parquet and read back as the next
step's ``docs``.  All but the last keep the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.near_duplicates import near_duplicate_components
from marginflow.llm.packing import pack_documents
from marginflow.llm.personal_data import without_personal_data
from marginflow.llm.queries import table, tokenizer
from marginflow.llm.repeated_passages import remove_repeated_passages
from marginflow.llm.toxicity import without_toxic
from marginflow.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity models reject.

    The models learn from those documents that the labels table covers.
    """
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Near copies share 80 percent of their five-word shingles.  Of repeated
    rows one stays; documents without words or without an id all stay.
    """
    groups = near_duplicate_components(docs, shingle_words=5, percent=80)
    kept = groups.where("kept and n_shingles > 0").select("doc_id").distinct()
    solid = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)) & F.col("doc_id").isNotNull()
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    some = docs.where(solid).join(kept, "doc_id", "left_semi").groupBy("doc_id", F.xxhash64("text")).agg(F.first(row).alias("row"))
    return some.select("row.*").unionByName(docs.where(~solid))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text out that repeats at least 100 bytes of an earlier place.

    Every document stays; a character split by a cut is dropped.
    """
    cut = remove_repeated_passages(docs, length=100, whole_characters=True)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, cards and phone numbers by their kind."""
    return without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), remember=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces.

    Each stage's result is written below the shared checkpoint folder.
    """
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
