"""From raw documents to packed training sequences.

The stages run in order, each over all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import jobs, mixing, packing, quality, repeated_spans, simhash
from orderlens.sources.tables import scratch_location


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_spans.remove_repeated_spans(docs, size=50)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs, jobs.SOURCE_WEIGHTS), max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, jobs.tokenizer_file(), jobs.END_ID, length=4096, with_ids=True)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next reads it.

    The result holds pieces of packed sequences with their token ids: joined by
    ``offset``, the ``ids`` of a ``sequence_id`` are one training sequence.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_location(spark, f"stage-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
