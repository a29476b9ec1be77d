"""Token counts from a stored cache, encoding only texts not seen before.

The cache is a Parquet table keyed by the digest of a text and the digest of
the tokenizer file, so a changed tokenizer never meets old counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokenizing import ShippedTokenizer
from rivulet.session import checkpoint_root

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Tokens of every text, without begin, end or added special tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).  Null texts count as empty.
    Texts missing from the cache are encoded once each and appended to it; two
    jobs that append the same text at once do no harm.  ``tokenizer_path`` is a
    ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tokenizer = ShippedTokenizer(spark, tokenizer_path)
    version = tokenizer.digest
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    sized = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).checkpoint()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return stored.where(F.col("tokenizer") == version).select("digest", "n_tokens")

    # One row stands for each new text; its id finds the text again without moving copies.
    missing = (sized.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
               .join(cached(), "digest", "left_anti"))
    found = texts.join(missing, (texts.digest == missing.digest)
                       & texts.doc_id.eqNullSafe(missing.doc_id), "left_semi")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"],
                                "n_tokens": tokenizer.counts(batch["text"].tolist())})

    (found.select("digest", "text").mapInPandas(encode, CACHE_SCHEMA)
     .write.mode("append").parquet(cache_path))
    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return sized.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
