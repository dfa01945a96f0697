"""Prepare a folder's documents for language-model training, stage by stage.

Each stage takes what the one before it kept. ``run`` writes every stage's
result as Parquet on shared storage and reads it back for the next, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import contamination, lines, packing, simhash, toxicity
from ledgerlens.llm.queries import toxicity_model, vocabulary
from ledgerlens.llm.shared import new_folder, stored
from ledgerlens.operators.ranking import global_positions


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half. Documents without text stay."""
    scored = toxicity.score(docs, toxicity_model(spark, sf_dir), out="_toxicity")
    return scored.filter("_toxicity < 0.5").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    kept = lines.drop_common_lines(docs, common=10)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id stay, as nothing can name them. Where different
    texts share an id, each is judged by its own text.
    """
    named = docs.filter("doc_id is not null")
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        found = simhash.near_duplicates(docs, shingle=4, distance=4)
        return docs.join(found.filter("doc_id != component_id"), "doc_id", "left_anti").select(docs.columns)
    # Places in the order of the ids stand for them, so that each row has its own.
    placed = stored(global_positions(named, [F.col("doc_id"), F.col("text")], "_place"), "placed-documents")
    found = simhash.near_duplicates(placed, shingle=4, distance=4, doc_id="_place").filter("doc_id != component_id")
    kept = placed.join(found.select(F.col("doc_id").alias("_place")), "_place", "left_anti").select(docs.columns)
    return docs.filter("doc_id is null").unionByName(kept)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 4,096, similar documents side by side."""
    return packing.pack(docs, vocabulary(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
