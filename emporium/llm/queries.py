"""The corpus jobs, each applied to a folder of Parquet tables with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import find_phrases
from emporium.llm.language_id import predict_languages, train_languages
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.packing import pack_documents
from emporium.llm.quality import judge_quality
from emporium.llm.storage import stored
from emporium.llm.secret_scan import KINDS, find_secrets
from emporium.llm.source_divergence import source_divergence
from emporium.llm.token_alignment import align_tokens
from emporium.llm.token_counts import count_tokens, piece_scores
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.token_ids import read_tokenizer
from emporium.llm.toxicity import score_toxicity, train_toxicity
from emporium.llm.web_archive import read_captures, write_archive
from emporium.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _word_tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; the smallest id of a group is kept."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=85)
    groups = groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside ten-word windows of benchmark items and the items they come from."""
    found = find_phrases(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.col("found.items")
    return found.select(
        "record.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _word_tokenizer())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed shard files and describe each document as read back."""
    shards, at = write_token_files(_table(spark, folder, "documents"), _word_tokenizer(), new_work_dir(spark, "token-files"))
    return read_token_files(shards, at)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, then find and read every record through the capture index."""
    pages = _table(spark, folder, "pages")
    index = write_archive(pages, new_work_dir(spark, "archive"))
    return read_captures(index, pages, with_payload=False).drop("url", "payload")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the measures behind the quality rules and whether the rules' joint verdict keeps it."""
    judged = judge_quality(_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("record.doc_id", *counts, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds and where all secrets lie."""
    found = find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("record.doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), live.alias("n_live"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under a public piece vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a third of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word shares of the sources of each language lie apart, and each source's most typical words."""
    return source_divergence(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokens(_table(spark, folder, "documents"), read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), pieces)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw a fifth of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = predict_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
