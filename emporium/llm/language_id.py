"""The language of texts: first its family, then one of the family's languages.

Every decision is made between two families or two languages of one family by
a linear support vector machine over the shares of letter groups in a text, so
closely related languages are told apart by what differs between those two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored
from emporium.llm.texts import LETTERS, slices
from emporium.operators.ranking import top_k_per_group

#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Uralic": ("et", "fi", "hu"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}
UNKNOWN = "und"
BUCKET_BITS = 12
GROUP_BYTES = 3
TEXTS_AT_ONCE = 1000


def letter_groups(texts: pa.Array) -> np.ndarray:
    """For each text, the square roots of the shares of its groups of one to GROUP_BYTES bytes, dealt to hash buckets.

    Letters are in lower case; every other character counts as a blank. The roots give every text the length 1.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64) << BUCKET_BITS, np.diff(offsets))
    letters = np.where(LETTERS[data], data, 0x20).astype(np.uint32)
    counts = np.zeros(len(texts) << BUCKET_BITS)
    group = np.zeros(len(letters), dtype=np.uint32)
    for size in range(1, min(GROUP_BYTES, len(letters)) + 1):
        last = size - 1
        group = (group[: len(letters) - last] << np.uint32(8)) | letters[last:]
        bucket = (group * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B % 2**32)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BUCKET_BITS)
        inside = text_of[: len(group)] == text_of[last:]
        counts += np.bincount((text_of[: len(group)] + bucket)[inside], minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Decider:
    """Chooses one of several names by the votes of one machine for each pair of them."""

    names: list[str]
    weights: np.ndarray
    constants: np.ndarray

    def decide(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the chosen name for each text, and how sure the closest of its votes is (0.5 to 1 if it won all)."""
        n = len(self.names)
        margins = shares @ self.weights + self.constants
        votes, sums, least = np.zeros((len(shares), n)), np.zeros((len(shares), n)), np.full((len(shares), n), np.inf)
        for (a, b), margin in zip(combinations(range(n), 2), margins.T, strict=True):
            for name, side in ((a, -margin), (b, margin)):
                votes[:, name] += side > 0
                sums[:, name] += np.tanh(side)
                least[:, name] = np.minimum(least[:, name], side)
        chosen = np.argmax(votes * n + sums, axis=1)
        return chosen, 1 / (1 + np.exp(-2 * np.clip(least[np.arange(len(shares)), chosen], -300, 300)))


@dataclass
class LanguageModel:
    families: Decider
    languages: list[Decider]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        shares = letter_groups(texts)
        found, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        family, sure = self.families.decide(shares) if self.languages else (np.full(len(texts), -1), score)
        for i, decider in enumerate(self.languages):
            mine = np.flatnonzero((family == i) & spoken)
            language, closer = decider.decide(shares[mine])
            found[mine] = np.array(decider.names, dtype=object)[language]
            score[mine] = np.minimum(sure[mine], closer)
        return pa.array(found, pa.string()), score


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            part = batch.slice(start, 100)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(list(letter_groups(part.column("text"))), pa.list_(pa.float64()))], ["lang", "shares"])


def support_vector_machine(rows: np.ndarray, side: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, float]:
    """The weights and constant that put rows of side 1 above 1 and rows of side -1 below -1, at a squared cost for each that is not.

    Newton steps on the rows that cost anything, the support vectors, until these stay the same.
    """
    alike = rows @ rows.T + 1
    costly, strength = np.ones(len(side), dtype=bool), np.zeros(len(side))
    for _ in range(50):
        strength[:] = 0
        strength[costly] = np.linalg.solve(alike[np.ix_(costly, costly)] + ridge * np.eye(costly.sum()), side[costly])
        now = side * (alike @ strength) < 1
        if (now == costly).all():
            break
        costly = now
    return strength @ rows, float(strength.sum())


def _machine(examples: pa.Table) -> pa.Table:
    rows = examples.column("shares").combine_chunks().flatten().to_numpy().reshape(len(examples), -1)
    weights, constant = support_vector_machine(rows, examples.column("side").to_numpy())
    return examples.slice(0, 1).select(["choice", "a", "b"]).append_column("weights", pa.array([weights])).append_column("constant", pa.array([constant]))


def train_languages(docs: DataFrame, max_examples: int = 400, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Learn to tell the languages of ``docs`` (doc_id, text, lang) apart.

    At most ``max_examples`` texts of each language are used, drawn by a hash
    of their id, and each pair of families or languages is learnt in a task of
    its own. Texts without id, language or any character are left out. A model
    without examples answers ``und``.
    """
    labelled = docs.where("doc_id is not null and lang is not null and text != ''")
    drawn = top_k_per_group(labelled.select("lang", "doc_id").distinct(), ["lang"], [F.xxhash64("doc_id"), F.asc("doc_id")], max_examples, salt_cols=["doc_id"])
    texts = labelled.select("doc_id", "lang", "text").join(drawn.select("lang", "doc_id"), ["lang", "doc_id"]).select("lang", "text")
    examples = stored(texts.mapInArrow(_examples, "lang string, shares array<double>"), "language-examples")
    family_of = {language: family for family, languages in families.items() for language in languages}
    members: dict[str, list[str]] = {}
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        members.setdefault(family_of.get(language, language), []).append(language)

    choices = [list(members), *members.values()]
    sides = [(i, a, b, language, float(side)) for i, names in enumerate(choices) for a, b in combinations(range(len(names)), 2) for name, side in ((names[a], -1), (names[b], 1)) for language in (members[name] if i == 0 else [name])]
    pairs = examples.join(docs.sparkSession.createDataFrame(sides, "choice int, a int, b int, lang string, side double"), "lang")
    fitted = pairs.select("choice", "a", "b", "side", "shares").groupBy("choice", "a", "b").applyInArrow(_machine, "choice int, a int, b int, weights array<double>, constant double").collect()

    def decider(choice: int) -> Decider:
        machines = sorted((m.a, m.b, m.constant, m.weights) for m in fitted if m.choice == choice)
        return Decider(choices[choice], np.array([m[3] for m in machines]).reshape(len(machines), 1 << BUCKET_BITS).T, np.array([m[2] for m in machines]))

    return LanguageModel(decider(0), [decider(i) for i in range(1, len(choices))])


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _ in slices(batch, batch.column("text")):
            for start in range(0, part.num_rows, TEXTS_AT_ONCE):
                some = part.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *map(pa.array, model.predict(some.column("text")))], ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text (doc_id, text): doc_id, lang_pred and score, 0 to 1.

    Null texts and those without any letter are ``und`` with score 0. Repeated
    rows and null ids are rows like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _predict(batches, shared.value), "doc_id bigint, lang_pred string, score double")
