"""Find benchmark phrases in training texts through an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.fm_index import FMIndex
from emporium.llm.spans import SPANS
from emporium.llm.storage import stored
from emporium.llm.texts import ALPHANUMERIC, expand, slices, split_words

PHRASE_BLOCK_BYTES = 16 << 20

FOUND = f"struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:{SPANS},words:{SPANS}>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass
class Phrases:
    """Distinct word windows of test items as symbols from 1 on, and the items that each belongs to."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    item_from: np.ndarray
    names: list[str | None]


def phrase_windows(names: list[str | None], texts: list[str | None], width: int) -> Phrases:
    """All windows of ``width`` words of each item; a shorter item is one window."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
    rows, items = [], []
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        for start in range(a, max(b - width, a if b > a else a - 1) + 1):
            window = symbols[start : min(start + width, b)] + 1
            rows.append(np.concatenate([np.zeros(width - len(window), np.int64), window]))
            items.append(item)
    windows, of = np.unique(np.array(rows, dtype=np.int64).reshape(-1, width), axis=0, return_inverse=True)
    order = np.argsort(of.ravel(), kind="stable")
    starts = np.searchsorted(of.ravel()[order], np.arange(len(windows) + 1))
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), np.array(items, dtype=np.int64)[order], starts, names)


def _search(texts: pa.Array, phrases: Phrases, earlier: list[dict | None]) -> pa.Array:
    """What the texts of one shard hold of the phrases, joined with what earlier passes found."""
    words = split_words(texts, ALPHANUMERIC)
    n, n_texts = len(words.starts), len(texts)
    hashes = words.hashes()
    vocabulary = np.append(phrases.vocabulary, np.uint64(0))
    symbols = np.searchsorted(phrases.vocabulary, hashes)
    symbols = np.where(vocabulary[symbols] == hashes, symbols + 1, 0) if len(phrases.vocabulary) else np.zeros(n, np.int64)
    #: Runs of words that all occur in phrases, each run behind one separator. Runs too short for any phrase go.
    starts_text = np.zeros(n + 1, dtype=bool)
    starts_text[words.first] = True
    known = symbols > 0
    first = known & (np.concatenate([[True], ~known[:-1]]) | starts_text[:-1]) if n else known
    run_starts = np.flatnonzero(first)
    run_ends = np.flatnonzero(known & (np.concatenate([~known[1:], [True]]) | starts_text[1:])) + 1 if n else run_starts
    long_enough = run_ends - run_starts >= phrases.lengths.min(initial=1 << 40)
    run_starts, run_lengths = run_starts[long_enough], (run_ends - run_starts)[long_enough]

    cover, pairs = np.zeros(n + 1, dtype=np.int64), np.zeros((0, 2), dtype=np.int64)
    if len(run_starts):
        word_at = expand(run_starts - 1, run_lengths + 1)
        sequence = np.where(np.isin(np.arange(len(word_at)), np.concatenate([[0], np.cumsum(run_lengths + 1)[:-1]])), 0, symbols[word_at])
        index = FMIndex(sequence, len(phrases.vocabulary) + 1)
        low, high = index.search(phrases.windows, phrases.lengths)
        window = np.repeat(np.arange(len(low)), high - low)
        place = word_at[index.locate(expand(low, high - low))]
        np.add.at(cover, place, 1)
        np.add.at(cover, place + phrases.lengths[window], -1)
        text_of = np.searchsorted(words.first, place, side="right") - 1
        met = np.unique(np.stack([text_of, window], axis=1), axis=0)
        counts = np.diff(phrases.item_from)[met[:, 1]]
        pairs = np.unique(np.stack([np.repeat(met[:, 0], counts), phrases.item_of[expand(phrases.item_from[met[:, 1]], counts)]], axis=1), axis=0)

    items = [list(found["items"]) if found else [] for found in earlier]
    for text, found in enumerate(earlier):
        for span in found["words"] if found else ():
            cover[words.first[text] + span["start"]] += 1
            cover[words.first[text] + span["end"]] -= 1
    for text, item in pairs.tolist():
        items[text].append(phrases.names[item])

    hit = np.cumsum(cover[:-1]) > 0
    before = np.concatenate([[0], np.cumsum(hit)])
    n_hit = before[words.first[1:]] - before[words.first[:-1]]
    span_starts = np.flatnonzero(hit & (np.concatenate([[True], ~hit[:-1]]) | starts_text[:-1])) if n else np.zeros(0, np.int64)
    span_ends = np.flatnonzero(hit & (np.concatenate([~hit[1:], [True]]) | starts_text[1:])) if n else span_starts
    spans, places = [[] for _ in range(n_texts)], [[] for _ in range(n_texts)]
    if len(span_starts):
        characters = words.characters_before()
        text_of = np.searchsorted(words.first, span_starts, side="right") - 1
        base, first_word = characters[words.offsets[text_of]], words.first[text_of]
        columns = [text_of, characters[words.starts[span_starts]] - base, characters[words.ends[span_ends]] - base, span_starts - first_word, span_ends + 1 - first_word]
        for text, a, b, i, j in zip(*(c.tolist() for c in columns), strict=True):
            spans[text].append({"start": a, "end": b})
            places[text].append({"start": i, "end": j})
    found = [pa.array(words.counts), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(spans, _SPANS), pa.array(places, _SPANS)]
    return pa.StructArray.from_arrays(found, ["n_words", "n_hit", "items", "spans", "words"])


def _mark(batches: Iterable[pa.RecordBatch], phrases: Phrases, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, batch.column("record").field(text_column)):
            found = _search(texts, phrases, part.column("found").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("record"), found], ["record", "found"])


def _blocks(items: DataFrame, limit: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    names, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if size and size + len(row["text"] or "") > limit:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row["name"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    yield names, texts


def find_phrases(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", width: int = 10) -> DataFrame:
    """Search every text for word windows of the test items.

    Returns one row per row of ``docs``: record (the whole row) and found, a
    struct of n_words, n_hit (words inside any occurrence), items (distinct
    ids, as strings, of the items with an occurring window) and spans (the
    joined occurrences, in characters, end exclusive).

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. A
    window has ``width`` words; an item of fewer words is one window. Null and
    empty texts have no words and no hits; items without words match nothing,
    and an item without id still marks words but is not named.

    Each task cuts its documents into shards of a few megabytes, indexes a
    shard, and looks up all windows at once. The windows travel to the tasks
    in blocks of at most 16 MB of item text; more items mean more passes.
    """
    marked = docs.select(F.struct("*").alias("record"), F.lit(None).cast(FOUND).alias("found"))
    schema = marked.schema
    items = items.select(F.col(item_column).cast("string").alias("name"), F.col(item_text_column).alias("text"))
    for i, (names, texts) in enumerate(_blocks(items, PHRASE_BLOCK_BYTES)):
        phrases = docs.sparkSession.sparkContext.broadcast(phrase_windows(names, texts, width))
        marked = (stored(marked, "marked") if i else marked).mapInArrow(lambda batches, phrases=phrases: _mark(batches, phrases.value, text_column), schema)
    named = F.array_distinct(F.filter("found.items", lambda name: name.isNotNull()))
    return marked.select("record", F.struct("found.n_words", "found.n_hit", named.alias("items"), "found.spans").alias("found"))
