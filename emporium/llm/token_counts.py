"""Token counts under a unigram vocabulary, with work shared between words that begin alike."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.texts import slices

WORDS_KEPT = 500_000
WORD_START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the text pieces of a sentencepiece model, from their rank by Zipf's law."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts the tokens of words: those of the most probable way to write the word, the fewest if several are.

    Words are taken in sorted order, which walks the trie of all words depth
    first: ``scores[i]`` is the best log-probability of the first i characters
    of the current branch, and a word only extends it beyond what it shares
    with the word before. A character that no piece covers costs one token per
    UTF-8 byte.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > WORDS_KEPT:
            self.known.clear()
        branch, scores, counts = "", [0.0], [0]
        for word in sorted(w for w in words if w not in self.known):
            text = WORD_START + word
            shared = len(os.path.commonprefix([branch, text]))
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                best, count = scores[-1] + size * self.unknown, counts[-1] + size
                for start in range(max(0, end - self.longest), end):
                    piece = self.pieces.get(text[start:end])
                    if piece is not None and (scores[start] + piece, -counts[start] - 1) > (best, -count):
                        best, count = scores[start] + piece, counts[start] + 1
                scores.append(best)
                counts.append(count)
            branch = text
            self.known[word] = counts[-1]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn([word for word in words if word])
        each = np.array([self.known[word] if word else 0 for word in words], dtype=np.int64)[coded.indices.to_numpy()]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        return total(each > 0), total(each)


def _count(batches: Iterable[pa.RecordBatch], pieces: dict[str, float]) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(pieces)
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counter.count(texts))], ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Words and unigram tokens of every text (doc_id, text): doc_id, n_words, n_tokens. Null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _count(batches, shared.value), "doc_id bigint, n_words bigint, n_tokens bigint")
