"""A cleaning pipeline for training texts: five stages from raw documents to packed sequences.

Every stage takes (spark, documents, folder of tables) and returns documents
with the same columns; the last returns where each document lies in the
training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import find_phrases
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.packing import pack_documents
from emporium.llm.quality import judge_quality
from emporium.llm.secret_scan import find_secrets
from emporium.llm.spans import merge_spans, replace_spans
from emporium.llm.storage import stored
from emporium.llm.token_ids import read_tokenizer


def _with_text(found: DataFrame, text: Column) -> DataFrame:
    """The documents in ``record`` with a changed text and its length."""
    changed = found.select("record", text.alias("text"))
    named = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*(named.get(c, F.col(f"record.`{c}`")).alias(c) for c in found.schema["record"].dataType.names))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the quality rules reject."""
    return judge_quality(docs).where("kept").select("record.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; texts without words stay.

    Rows are told apart by a key of their own, as ids may be null or repeated.
    A row without an id is kept only where no row of its group has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")), "keyed-documents")
    groups = near_duplicate_groups(rows.select("row", "record.text"), id_column="row").select(F.col("id").alias("row"), "component")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("row", "record.doc_id").join(groups, "row").groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("record.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all passages of benchmark items out of the texts."""
    found = find_phrases(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _with_text(found, replace_spans(F.col("record.text"), F.col("found.spans"), ""))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a placeholder where a secret stood."""
    return _with_text(find_secrets(docs), replace_spans(F.col("record.text"), merge_spans(F.col("secrets")), "[SECRET]"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, storing the result of each before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
