"""A cleaning run over raw documents: from toxic texts to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import decontamination, near_duplicates, packing, secrets, toxicity
from stockroom.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; all labels may be learned from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_documents(docs, *toxicity.train(docs, labels), threshold=0.3)
    return scored.where("predicted = 0").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and of repeated rows one.

    Documents without an id come last in their group. Rows that share an id are told apart by text.
    """
    linked = near_duplicates.link_texts(docs)
    alone = F.when(F.col("root").isNull(), F.struct("doc_id", "text_key")).alias("alone")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    kept = linked.groupBy("root", alone).agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_key"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    hit = decontamination.small(hit)
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_key"]), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
