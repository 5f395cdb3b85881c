"""Turn a table of raw documents into token sequences to train on.

Five stages, each over all rows that the stage before it kept: drop documents of low
quality, drop exact copies, keep one of each group of near copies, cut benchmark
passages, and encode.  Every stage's result is written as Parquet to the session's shared
folder and read back, so a failure costs one stage.

``documents`` has the columns doc_id, text, lang, source and n_chars; further columns
are carried along up to the last stage.  Stages take null texts for empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avlflow.llm import decontamination, exact_dedup, pieces, quality, simhash
from avlflow.llm.queries import piece_model
from avlflow.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier, learned from ``labels``, accepts."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.accepted(docs, model)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _listed(docs: DataFrame, found: DataFrame) -> Column:
    """Whether a document's id and text are those of a row of ``found`` (``id, text_sha256``)."""
    return docs["doc_id"].eqNullSafe(found["id"]) & (_digest(docs["text"]) == found["text_sha256"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of all with the same text: one with the largest id."""
    found = exact_dedup.exact_duplicates(docs).where("not kept").select("id", "text_sha256", F.expr("id <=> keep_id").alias("again")).checkpoint()
    rest = docs.join(found, _listed(docs, found), "left_anti")
    again = found.where("again")
    if again.isEmpty():
        return rest
    # Rows that share id and text with the one that stays were all left out above; one of each comes back.
    repeated = docs.join(again, _listed(docs, again), "left_semi")
    row = repeated.select(F.struct(*repeated.columns).alias("row"), "doc_id", "text")
    return rest.union(row.groupBy("doc_id", _digest(F.col("text"))).agg(F.first("row").alias("row")).select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; those without an id come last.

    Different texts may share an id, so a document is known by its id and text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), _digest(F.col("text")).alias("text_sha256"))
    found = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_column="key", shingle_words=3, max_bits=3)
    copies = found.where("id <> component_id").select("id.id", "id.text_sha256")
    return docs.join(copies, _listed(docs, copies), "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; the rest of each document stays."""
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), "text")
    clean = decontamination.benchmark_overlap(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row")
    return clean.select("id.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with a SentencePiece model; ``text`` is decoded from the tokens."""
    return pieces.encode_texts(docs, piece_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
