"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame``, each one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import decontamination, neighbours, packing, sharding, token_counts, toxicity
from newsflow.llm.near_duplicates import near_duplicate_groups
from newsflow.llm.repeated_passages import repeat_report
from newsflow.llm.tables import ready


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names, on this machine and every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of the benchmark, and which items they come from."""
    found = decontamination.with_overlap(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("overlap.items").cast("array<string>")), ",")
    n_hit = F.aggregate("overlap.runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"), F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.size("overlap.runs") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048; the tokens of each piece are given by their checksum."""
    pieces = packing.tokenize_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def held_out() -> Column:
    """Documents that no model learns from: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model fitted on the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", model, docs).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document stand in passages of 100 bytes that appear earlier in the corpus, and a checksum of the rest."""
    return repeat_report(table(spark, folder, "documents"))
