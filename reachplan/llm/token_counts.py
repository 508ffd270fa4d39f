"""Token counts through a digest cache.

Counting tokens is dear and texts repeat, within a collection and from one
release of it to the next. Counts are therefore kept in a table under the
digest of the content and the digest of the tokenizer file. A run joins its
documents to that table, encodes one document for each digest that is missing,
and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import write_once
from reachplan.llm.tokens import piece_counter
from reachplan.session import work_dir

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def _stored(docs: DataFrame, cache: str) -> DataFrame:
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache) if there else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model_path: str, cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document under a SentencePiece model.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). ``cache`` names the folder of the count table,
    shared by all machines and kept between runs; without it the run starts a
    new one. Content is normalised only as far as counts allow: a null text is
    an empty one. Repeated texts are encoded once. Every row gets its row, also
    if its id is null or repeated. Other columns are ignored; an empty table
    gives an empty result.
    """
    cache = cache or work_dir(docs.sparkSession, "token-cache")
    with open(model_path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    keys = write_once(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), "text-digests")
    known = _stored(docs, cache).where(F.col("tokenizer") == version)
    missing = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti").withColumnRenamed("digest", "wanted")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(model_path)
        for batch in batches:
            n = [count(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([version] * len(n), pa.string()), pa.array(n, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    # An id can stand for several texts, so the digest must agree too.
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("wanted"))
    texts = docs.select("doc_id", text.alias("text"), digest).join(missing.hint("shuffle_hash"), same).select("digest", "text")
    texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = _stored(docs, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens").dropDuplicates(["digest"])
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
