"""Text preparation jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package, with its production parameters, to
a whole table.  Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm import byte_pairs, fingerprints, main_text, manifest, near_duplicates, packing, personal_data, quality
from marginflow.llm import repeated_passages, similar_vectors, token_alignment, toxicity, word_repeats


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder.

    Python workers import this package, so its folder joins their path; on a
    cluster, install the package or pass it with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, paths]))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Content of a tokenizer file."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with a third of the ids held out of training."""
    return quality.held_out_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probabilities and decision for every document."""
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicate_components(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    cut = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness."""
    return fingerprints.compare_with_next(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of embeddings with a cosine of at least 0.93 within their label."""
    return similar_vectors.similar_vector_components(table(spark, tables_dir, "embeddings"), cosine=0.93)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return byte_pairs.encoding_digests(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 words that earlier documents hold."""
    cut = word_repeats.remove_repeated_words(table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    pieces = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    return token_alignment.alignment_report(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), pieces)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of the documents, checked against a partly altered copy."""
    return manifest.tamper_report(table(spark, tables_dir, "documents"))
