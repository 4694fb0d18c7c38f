"""Turn a folder of documents into training sequences.

Toxic documents go first, then all but one of each group of near copies, then
passages that stand earlier in the corpus and documents that hold benchmark
passages. What is left is tokenized and packed.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm import decontamination, near_duplicates, packing, repeated_passages, toxicity
from newsflow.llm.queries import held_out, table, tokenizer_file
from newsflow.llm.tables import ready, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels").filter(~held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    ready(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier one."""
    ready(spark)
    return repeated_passages.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a sequence of at most 2048."""
    return packing.pack(packing.tokenize_documents(docs, tokenizer_file("byte_bpe_50k.json")))


#: Each takes the documents that the one before it kept. All but the last return them with the same columns.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark overlap", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what each returns is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
