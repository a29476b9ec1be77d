"""Training corpus from raw documents: five stages, each stored before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import decontamination, language_id, line_dedup, ngram_join, packing
from rivulet.session import work_dir
from rivulet.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents near a language that the labelled ones teach; texts without letters go."""
    model = language_id.fit_centroids(docs)
    return language_id.identify_languages(docs, model).where("not rejected").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier document's."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return ngram_join.drop_similar_documents(docs, width=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no 10-word window of a benchmark item."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 2048; one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, work_dir(spark, "token-pieces"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
