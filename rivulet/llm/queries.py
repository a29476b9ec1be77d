"""The training-data operators applied to a folder of stored tables.

Each function takes the session and the folder holding ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and covers
the whole table.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (decontamination, exact_dedup, fill_in_middle, language_id, line_dedup, maxent_scoring,
                         ngram_join, packing, sharding, substring_dedup, token_counts, url_filter, whitening)
from rivulet.session import checkpoint_root, work_dir
from rivulet.sources.tables import table_path

#: Verdict and host + path of the URL rules.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth (by CRC-32 of the id) whose labels were not used.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit_centroids(docs.where(~held_out).select("text", "lang"))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, each numbered from 0."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.withColumns({"size": sharding.text_bytes(F.col("text")) + 16, "text_crc32": F.crc32(text)})
    return sharding.shard_documents(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, one row per piece."""
    checkpoint_root(spark)
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests.checkpoint()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document line with its group of near duplicates and whether it stays."""
    return line_dedup.line_groups(_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in ASCII white space at most."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, one row per passage and document."""
    return substring_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item."""
    found = decontamination.find_benchmark_text(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Tokens of every document; counts found in the cache table are used, new ones added to it (default: a new table)."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                     cache_path or work_dir(spark, "token-counts"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_pages(pages, URL_RULES).drop("url")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four whitened principal components."""
    return whitening.whitened_components(_table(spark, tables_dir, "embeddings"))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's fill-in-the-middle form, and of the text restored from it."""
    return fill_in_middle.text_digests(fill_in_middle.rearranged_pieces(_table(spark, tables_dir, "documents")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them.

    ``held_out`` marks the seventh (by CRC-32 of the id) that was not learned from.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = maxent_scoring.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
