"""From raw documents to packed training sequences.

Every stage works on the documents that the stage before it kept. All stages but the last
return rows of the documents table as they are; the last returns the place of each piece of
text in the packed sequences. Rows that share a doc_id count as one document, except that
exact dedup keeps each of its different texts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import exact_dedup, packing, quality_classifier, quality_rules, simhash
from lakeshelf.llm.components import saved
from lakeshelf.workspace import new_workspace, remove_own_folder


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``wanted (doc_id)``."""
    wanted = wanted.withColumnRenamed("doc_id", "wanted_id")
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi")


def keep_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, quality_classifier.graded(docs, model).where("kept").select("doc_id"))


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _only(docs, quality_rules.judged(docs).where("kept").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where equal texts share a doc_id.

    Of those, the longest stays. Only they are grouped; other texts just meet their keys.
    """
    kept = exact_dedup.duplicate_groups(docs).where("kept").groupBy("doc_id", "text_sha256")
    kept = saved(kept.agg(F.count("*").alias("n")))
    digest = exact_dedup.text_digest(docs["text"])

    def rows(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("wanted_id"), F.col("text_sha256").alias("wanted_digest"))
        same = docs["doc_id"].eqNullSafe(wanted["wanted_id"]) & (digest == wanted["wanted_digest"])
        return docs.join(wanted, same, "left_semi")

    single = rows(kept.where("n = 1"))
    if kept.where("n > 1").isEmpty():
        return single
    longest = F.max(F.struct(F.char_length("text").alias("n_chars"), F.struct(*docs.columns).alias("row")))
    repeated = rows(kept.where("n > 1")).groupBy("doc_id", digest).agg(longest["row"].alias("row"))
    return single.unionByName(repeated.select("row.*"))


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return _only(docs, groups.where("doc_id <=> component_id").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_graded),
    ("quality rules", keep_regular),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_variant),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage."""
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        path = new_workspace(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_own_folder(spark, written)
        written = path
    return STAGES[-1][1](spark, docs, sf_dir)
