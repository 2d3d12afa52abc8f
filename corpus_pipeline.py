"""Clean a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. Its result is written as Parquet
and read again before the next begins, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm import bpe, decontamination, near_duplicates, quality, repeats
from gazette.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from ``labels``."""
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    # Without any label there is no reason to reject a document.
    return docs.where(quality.score_of(F.col("text"), model) >= quality.ACCEPTED) if model else docs


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new folder and read back."""
    path = job_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, each as one ``row``, with a unique ``row_key``, as ids may be missing or repeated.

    They are written, since the keys would change if the rows were read in other portions.
    """
    return _stored(spark, docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("row")), "keyed_documents")


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts, with the row key in place of the id."""
    return keyed.select(F.col("row_key").alias("doc_id"), "row.text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group: that with the least id, if any has one."""
    keyed = _keyed(spark, docs)
    groups = near_duplicates.near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias("row_key"), "component_id")
    members = _stored(spark, groups.join(keyed.select("row_key", "row.doc_id"), "row_key"), "group_members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    copies = _stored(spark, members.join(kept, "row_key", "left_anti").select("row_key"), "copies")
    return keyed.join(copies, "row_key", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without long passages that occur more than once."""
    return repeats.without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    keyed = _keyed(spark, docs)
    found = decontamination.find_passages(_by_key(keyed), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = _stored(spark, found.select(F.col("doc_id").alias("row_key")).distinct(), "leaks")
    return keyed.join(leaks, "row_key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_documents(docs, bpe.tokenizer_text())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each leaves is kept in the job's folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
