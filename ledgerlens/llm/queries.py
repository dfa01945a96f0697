"""The text operators applied to a folder of Parquet tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (caps, contamination, fingerprints, lines, packing, passages, resampling, simhash, token_files,
                            toxicity, warc)
from ledgerlens.llm.shared import new_folder

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files, read them back, and digest each document's ids."""
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), new_folder(spark, "tokens"),
                                          vocabulary(), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens and digest each piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), vocabulary(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share and digest what each document keeps."""
    kept = lines.drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), common=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = contamination.find_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents that aren't held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out())
    return toxicity.train(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out ones marked."""
    scored = toxicity.score(_table(spark, data_dir, "documents").select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and report each page's record."""
    files = warc.write_archives(warc.payload_chunks(_table(spark, data_dir, "pages")), new_folder(spark, "archives"))
    return warc.read_archives(files, data=False).filter("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document, compared with an edited copy and with the next document."""
    return fingerprints.edited_pairs(_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 85 % of all documents that importance resampling draws towards those labelled as good."""
    good = _table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return resampling.resample(_table(spark, data_dir, "documents"), good, share=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty or more words that a document nearly shares with another one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return caps.near_duplicates(_table(spark, data_dir, "embeddings"), cosine=0.95)
