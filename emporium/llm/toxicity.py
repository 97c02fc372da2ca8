"""Toxicity scores from words and their beginnings, regularised so that exchanging one social group for another hardly changes them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.near_duplicates import lists
from emporium.llm.storage import stored
from emporium.llm.texts import ALPHANUMERIC, Words, slices, split_words

#: Words for groups of people that are exchanged for one another in labelled texts.
IDENTITY_TERMS = ("women", "men", "black", "white", "asian", "muslim", "christian", "jewish", "gay", "straight", "immigrants", "disabled")
#: Lengths in characters of the word beginnings that are counted, so that the forms of one word count together.
BEGINNINGS = (4, 5, 6)
#: The two lowest bits of a feature: 0 for a word that occurs, or how many words at least have a beginning.
MOST = 3
_LEVEL = np.uint64(3)


@dataclass
class ToxicityModel:
    """Log-odds of a toxic text: a constant, and what each feature (see ``text_features``) adds once when it is met."""

    features: np.ndarray
    weights: np.ndarray
    constant: float
    identity: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.constant + present @ self.weights)))


def _beginnings(words: Words, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first characters of all words that are long enough, for each length, and their texts."""
    characters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    before = words.characters_before()
    first, length = before[words.starts], before[words.ends] - before[words.starts]
    long = [np.flatnonzero(length >= n) for n in BEGINNINGS]
    starts = np.concatenate([words.starts[at] for at in long])
    ends = np.concatenate([characters[first[at] + n] for at, n in zip(long, BEGINNINGS, strict=True)])
    return Words(words.data, words.offsets, starts, ends, words.first).hashes(), np.concatenate([owners[at] for at in long])


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """True where a value is in ``of``, which is sorted."""
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values if len(of) else np.zeros(len(values), dtype=bool)


def text_features(texts: pa.Array, identity: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and the texts they belong to, sorted by text.

    A feature is a word that occurs, or a word beginning that one, two, or
    three and more words of the text have. Identity terms count as words only,
    so exchanging one for another changes nothing else. With ``wanted``
    (sorted), other features may be left out.
    """
    words = split_words(texts, ALPHANUMERIC)
    owners = np.repeat(np.arange(len(texts)), words.counts)
    whole = words.hashes() & ~_LEVEL
    other = ~_member(whole, identity)
    begun, begun_owners = _beginnings(Words(words.data, words.offsets, words.starts[other], words.ends[other], words.first), owners[other])
    begun &= ~_LEVEL
    if wanted is not None:
        roots = np.unique(wanted & ~_LEVEL)
        met, begun_met = _member(whole, roots), _member(begun, roots)
        whole, owners, begun, begun_owners = whole[met], owners[met], begun[begun_met], begun_owners[begun_met]
    order = np.lexsort((begun, begun_owners))
    begun, begun_owners = begun[order], begun_owners[order]
    values, texts_of = [whole], [owners]
    for level in range(1, MOST + 1):
        #: The n-th of equal neighbours is reached where the value n - 1 places before is the same.
        back = level - 1
        same = (begun[back:] == begun[: len(begun) - back]) & (begun_owners[back:] == begun_owners[: len(begun) - back])
        values.append(begun[back:][same] | np.uint64(level))
        texts_of.append(begun_owners[back:][same])
    value, text = np.concatenate(values), np.concatenate(texts_of)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], text[new]


def _presence(values: np.ndarray, owners: np.ndarray, n_texts: int, features: np.ndarray) -> np.ndarray:
    """A texts x features matrix of 0 and 1; ``features`` is sorted."""
    out = np.zeros((n_texts, len(features)))
    met = _member(values, features)
    out[owners[met], np.searchsorted(features, values[met])] = 1
    return out


def fit(present: np.ndarray, toxic: np.ndarray, features: np.ndarray, identity: np.ndarray, fairness: float = 100.0, ridge: float = 0.5) -> ToxicityModel:
    """Fit a logistic model on a texts x features matrix of 0 and 1.

    Each labelled text with identity terms is compared with a copy in which
    every term is exchanged for the next one; the squared change of its
    log-odds is added to the loss ``fairness`` times.
    """
    terms = np.searchsorted(features, identity)
    exchanged = present.copy()
    exchanged[:, terms] = np.roll(present[:, terms], 1, axis=1)
    change = (exchanged - present)[present[:, terms].any(axis=1)]
    rows = np.hstack([present, np.ones((len(toxic), 1))])
    penalty = np.diag([ridge] * len(features) + [1e-6])
    penalty[:-1, :-1] += fairness * change.T @ change
    weights = np.zeros(len(features) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ weights))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (toxic - p) - penalty @ weights)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(features, weights[:-1], float(weights[-1]), identity)


def _examples(batches: Iterable[pa.RecordBatch], identity: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            values, owners = text_features(texts, identity)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), lists(values, np.bincount(owners, minlength=len(texts)))], ["toxic", "features"])


def _likelihood_ratio(texts: Column, hits: Column, n: int, n_toxic: float) -> Column:
    """How strongly a feature of ``texts`` texts, ``hits`` of them toxic, depends on the label."""
    cells = [(hits, texts * n_toxic / n), (texts - hits, texts * (n - n_toxic) / n), (n_toxic - hits, (n - texts) * n_toxic / n), (n - texts - n_toxic + hits, (n - texts) * (n - n_toxic) / n)]
    return 2 * sum((F.when((seen > 0) & (due > 0), seen * F.log(seen / due)).otherwise(0.0) for seen, due in cells), F.lit(0.0))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, identity_terms: tuple[str, ...] = IDENTITY_TERMS, max_features: int = 500, evidence: float = 30.0) -> ToxicityModel:
    """Train on labelled documents (docs: doc_id, text; labels: doc_id, toxic 0 or 1).

    Features whose occurrence depends on the label (a likelihood-ratio
    statistic of at least ``evidence``) enter the model, the strongest
    ``max_features`` at most, and all identity terms. At most ``max_examples``
    labels are used, drawn by a hash of their id, so the model is fitted on the
    driver. Labels that are null or have no document are left out. Without any
    label every text scores 0.5.
    """
    identity = np.unique(split_words(pa.array(identity_terms), ALPHANUMERIC).hashes() & ~_LEVEL)
    drawn = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    examples = stored(labelled.mapInArrow(lambda batches: _examples(batches, identity), "toxic double, features array<bigint>"), "toxicity-examples")
    n, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, identity)
    counts = examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits"))
    strong = counts.withColumn("strength", _likelihood_ratio(F.col("texts"), F.col("hits"), n, n_toxic)).where(F.col("strength") >= evidence)
    strong = strong.orderBy(F.desc("strength"), "feature").limit(max_features).select("feature").toArrow()
    features = np.union1d(strong.column("feature").to_numpy().view(np.uint64), identity)

    chosen = F.array_intersect("features", F.lit(features.view(np.int64)))
    rows = examples.select("toxic", chosen.alias("features")).toArrow()
    met = rows.column("features").combine_chunks()
    owners = np.repeat(np.arange(n), np.diff(met.offsets.to_numpy()))
    present = _presence(met.flatten().to_numpy().view(np.uint64), owners, n, features)
    return fit(present, rows.column("toxic").to_numpy(), features, identity)


def _score(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            present = _presence(*text_features(texts, model.identity, model.features), len(texts), model.features)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(present))], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each text (doc_id, text) is toxic: doc_id, score. Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _score(batches, shared.value), "doc_id bigint, score double")
