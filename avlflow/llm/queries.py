"""Reports over whole tables, one for each operator of this package.

Each takes the folder that holds the tables ``documents``, ``labels`` and
``benchmark``, and ``embeddings`` as Parquet datasets, and returns one row per document or vector with ids, counts and
digests to compare runs by.  The operators themselves return texts and spans.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avlflow.llm import decontamination, exact_dedup, pieces, quality, secrets, sharding, simhash, substring_dedup
from avlflow.llm import vector_codes as vector_compression
from avlflow.operators.joins import dimension_join

SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into shards of equal bytes: where each document stands in which shard."""
    return sharding.shard_by_bytes(_table(spark, root, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier learned from the labels that are not held out."""
    docs = _table(spark, root, "documents")
    scored = quality.score(docs, quality.fit(docs, _table(spark, root, "labels")))
    return scored.select(F.col("id").alias("doc_id"), quality.held_out("id").alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents")).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold credentials: counts of the known forms, and all spans as text."""
    found = secrets.find_secrets(_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    everything = F.array_sort(F.concat("known", "random"))
    return found.select(
        F.col("id").alias("doc_id"), *(count(form.kind) for form in secrets.FORMS), _sha256(listed(F.col("known"))).alias("base_sha256"), listed(everything).alias("spans")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with close fingerprints, named by their smallest document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def piece_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model, and decode it again."""
    encoded = pieces.encode_texts(_table(spark, root, "documents"), piece_model(tokenizers))
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", "tokens", "text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages that occur earlier, and a digest of the rest."""
    left = substring_dedup.without_repeats(_table(spark, root, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark phrases, and of which items."""
    found = decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress every embedding to a short code, with the error of each and of each label's vectors."""
    encoded, codebooks = vector_compression.compress(_table(spark, root, "embeddings"), "embedding", "vec_id", ["vec_id", "label"])
    encoded = encoded.checkpoint()
    labels = encoded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    joined = dimension_join(encoded, labels, on=F.col("label").eqNullSafe(F.col("same_label")), how="inner", small_rows=labels.count())
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
