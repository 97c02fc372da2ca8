"""Made-up texts for the corpus operators, odd rows included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(400)) for _ in range(n_words))


@pytest.fixture(scope="session")
def tokenizer() -> str:
    from emporium.llm.token_ids import read_tokenizer

    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents(spark: SparkSession, texts: list[str | None], source: str | None = "s") -> DataFrame:
    return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " \n\t ", "é", "one two", "a" * 5000, prose(1, 3000), prose(2, 80), prose(2, 80), "Hello, world. It's <|endoftext|> here... ÄÖ 12,5\u00a0x!"]
