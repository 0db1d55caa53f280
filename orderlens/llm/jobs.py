"""The operations of this package over the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import alignment, chat, fingerprints, mixing, packing, piece_counts, private_data, quality, repeated_spans, sharding, simhash, token_store
from orderlens.sources.tables import scratch_location

# Ends every document in stored and packed token ids.
END_ID = 2
# Weights of the sources in turn, by name.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SHARDS = 8


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a store and report each document as read back."""
    path = scratch_location(spark, "tokens")
    token_store.write_token_store(_documents(spark, folder), path, tokenizer_file(), END_ID)
    return token_store.document_checksums(token_store.read_segments(spark, path))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each speaker's side."""
    return chat.perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def greedy_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    vocabulary = piece_counts.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    return piece_counts.piece_counts(_documents(spark, folder), vocabulary)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_documents(spark, folder), shingle_words=3, distance=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(_documents(spark, folder), tokenizer_file(), END_ID, length=4096)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and whether each document passes."""
    return quality.document_quality(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    docs = _documents(spark, folder)
    plan = mixing.mix_plan(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), max_epochs=3)
    mix = mixing.with_mix(docs.select("doc_id", "text", "source"), plan)
    return mix.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                      (F.col("_mix.size") * F.col("_mix.whole") + F.col("_mix.part")).alias("taken"), "source")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a partly replaced version of it."""
    return fingerprints.compare_with_edits(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words known from earlier ones are gone."""
    return repeated_spans.repeated_word_counts(_documents(spark, folder), size=50)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return sharding.shard_by_bytes(_documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer line up in every document."""
    aligned = alignment.align_tokens(
        _documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the usual forms, and all spans found."""
    spans = private_data.private_spans(_documents(spark, folder))

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    usual = F.filter("spans", lambda s: s["usual"])
    return spans.select("doc_id", *map(number, private_data.KINDS), F.sha2(written(usual), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
