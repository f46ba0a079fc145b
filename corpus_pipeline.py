"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the stage
before it kept and returns a table.  ``run`` writes each stage's table to the
shared work folder and reads it again for the next, so that a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import bpe, decontamination, line_dedup, quality, simhash
from sightline.operators.materialize import write_through


def columns_of(docs: DataFrame, text: Column | None = None) -> list[Column]:
    """The columns of ``docs`` out of the struct ``document``; a new text, if
    given, takes the old one's place and sets n_chars."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(f"document.{c}")).alias(c) for c in docs.columns]


def keep_clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for junk or abuse go."""
    scorers = quality.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.judge(docs, scorers, keep_text=True).where("keep").select(columns_of(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them only."""
    return line_dedup.drop_repeated_lines(docs).select(columns_of(docs, F.col("kept_text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    found = simhash.near_duplicates(docs)
    others = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions or answers go."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.find_benchmark_text(docs, benchmark, keep_text=True).where("n_hit = 0").select(columns_of(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian 32-bit numbers."""
    return bpe.encode_texts(docs, bpe.read_vocabulary()).select("document.doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_clean_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
