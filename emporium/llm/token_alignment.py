"""Which tokens of two tokenizers stand for the same bytes of a text.

Neither tokenizer joins a word with the blank after it, so a text's tokens are
those of its words, each with the blank before it. Where tokens of both end
before a token of each that opens with a blank, the text is split into windows
of token ids, mostly single words. The same ids always align alike, so each
distinct window is read and aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from emporium.llm.near_duplicates import lists
from emporium.llm.storage import stored
from emporium.llm.texts import expand, slices

#: Distinct words that a worker remembers, about 200 bytes each, and words that it reads at once.
WORDS_KEPT, WORDS_AT_ONCE = 400_000, 1000
BLANK = 0x20


@dataclass
class Vocabulary:
    """The bytes of every token id, one after another."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        return cls(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[expand(self.starts[ids], self.sizes[ids])]


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenStore:
    """The token ids of many words, laid end to end."""

    def __init__(self):
        self.ids, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places and their number in each word."""
        counts = self.ends[places + 1] - self.ends[places]
        return self.ids[expand(self.ends[places], counts)], counts


@dataclass
class Alignments:
    """Aligned words: for each its tokens under A and B, groups, their digits, and linked id pairs (A's id in the upper half), laid end to end."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    spelled: list[bytes]
    n_pairs: np.ndarray
    pairs: np.ndarray


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        to_byte = byte_characters()
        names = {i: name for name, i in self.a.get_vocab().items()}
        spelled = lambda name: bytes(to_byte[c] for c in name) if all(c in to_byte for c in name) else name.encode()
        self.spelled_a = Vocabulary.of([spelled(names.get(i, "")) for i in range(max(names, default=-1) + 1)])
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("\u2581", " ").encode()
        self.spelled_b = Vocabulary.of([piece(i) for i in range(self.b.vocab_size())])
        self.digits = Vocabulary.of([b"%d," % i for i in range(max(len(self.spelled_a.sizes), len(self.spelled_b.sizes)))])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.of_a, self.of_b = TokenStore(), TokenStore()

    def _read(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of words, each with the blank before it, under A and B, and their number in each word.

        The words are read as one text. Both tokenizers must spell it byte for
        byte and end a token with every word; otherwise the words are read
        alone, and one that still cannot be spelled gets no tokens.
        """
        text = "".join(words)
        ends = np.cumsum([len(word.encode()) for word in words])
        a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)
        b = np.array(self.b.encode(text[1:]) or [self.b.piece_to_id("\u2581")], dtype=np.int64)
        out = []
        for ids, vocabulary in ((a, self.spelled_a), (b, self.spelled_b)):
            token_ends = np.cumsum(vocabulary.sizes[ids])
            last = np.searchsorted(token_ends, ends)
            if vocabulary.spell(ids).tobytes() != text.encode() or (token_ends[last] != ends).any():
                none = np.zeros(0, np.int64), np.zeros(1, np.int64)
                alone = [self._read([word]) for word in words] if len(words) > 1 else [[none, none]]
                return [(np.concatenate([w[side][0] for w in alone]), np.concatenate([w[side][1] for w in alone])) for side in (0, 1)]
            out.append((ids, np.diff(last + 1, prepend=0)))
        return out

    def learn(self, words: list[str]) -> None:
        joined = [word for word in words if ENDS_WORD.search(word)]
        alone = [word for word in words if not ENDS_WORD.search(word)]
        read = [self._read(group) for group in [joined[i : i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)] + [[word] for word in alone]]
        self.places.update(zip(joined + alone, range(len(self.places), len(self.places) + len(words)), strict=True))
        for store, found in ((self.of_a, [r[0] for r in read]), (self.of_b, [r[1] for r in read])):
            store.add([ids for ids, _ in found], [counts for _, counts in found])

    def align_words(self, places: np.ndarray) -> Alignments:
        """Cut the tokens of words into groups between the offsets where tokens of both end, and link all A and B tokens of a group."""
        (a, n_a), (b, n_b) = self.of_a.take(places), self.of_b.take(places)
        word_of = np.repeat(np.arange(len(places)), n_a)
        _, last_a, last_b = np.intersect1d(np.cumsum(self.spelled_a.sizes[a]), np.cumsum(self.spelled_b.sizes[b]), assume_unique=True, return_indices=True)
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
        met = in_b[group_a]
        pairs = np.repeat(a, met) << 32 | b[expand((last_b + 1 - in_b)[group_a], met)]

        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ids, ending = np.concatenate([a, b])[order], np.full(len(a) + len(b), ord(","), dtype=np.uint8)
        ending[last_a], ending[len(a) + last_b] = ord("|"), ord(";")
        digits = self.digits.spell(ids)
        token_ends = np.cumsum(self.digits.sizes[ids])
        digits[token_ends - 1] = ending[order]
        ends = np.concatenate([[0], token_ends])[np.cumsum(n_a + n_b)].tolist()
        digits = digits.tobytes()
        total = lambda of, weights=None: np.bincount(of, weights=weights, minlength=len(places)).astype(np.int64)
        return Alignments(n_a, n_b, total(word_of[last_a]), [digits[i:j] for i, j in pairwise([0, *ends])], total(word_of, met), pairs)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Alignments]:
        """The words of all texts, none of them empty: their texts, which distinct word each is, and the distinct words aligned.

        Texts that a tokenizer cannot spell have no words here.
        """
        texts = pc.binary_join_element_wise(pa.scalar(" "), texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets, data = np.frombuffer(offsets, dtype=np.int64)[: len(texts) + 1], np.frombuffer(data, dtype=np.uint8)
        starts = np.union1d(word_starts(data), offsets[:-1])
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, offsets[-1])), texts.buffers()[2]]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if len(self.places) + len(new) > WORDS_KEPT:
            self.forget()
            new = distinct
        if new:
            self.learn(new)
        found = self.align_words(np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct)))
        which, text_of = words.indices.to_numpy(), np.searchsorted(offsets, starts, side="right") - 1
        unread = (found.n_a == 0)[which]
        whole = np.bincount(text_of[unread], minlength=len(texts))[text_of] == 0
        return text_of[whole], which[whole], found


#: Ends in a character that is no white space in any tokenizer, neither of ASCII nor of the spaces from U+0085 to U+3000.
ENDS_WORD = re.compile("[!-~\u00c0-\u07ff\u4000-\ud7ff]\\Z")


def word_starts(data: np.ndarray) -> np.ndarray:
    """Offsets of the blanks that follow a character as in ENDS_WORD."""
    at = np.flatnonzero(data == BLANK)
    before = lambda n: np.where(at >= n, data[np.maximum(at - n, 0)], 0)
    last, second, third = before(1), before(2), before(3)
    two, three = (second >= 0xC3) & (second < 0xE0), (third >= 0xE4) & (third < 0xEE) & (second >= 0x80) & (last >= 0x80)
    return at[((last > BLANK) & (last < 0x7F)) | two | three]


@lru_cache(maxsize=1)
def _shared_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of this worker process; later tasks find the windows that earlier ones met."""
    return Aligner(byte_level, pieces)


def _alignments(batches: Iterable[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    """One row per text: what its tokens are, and how often it holds which of its slice's id pairs.

    The first text of a slice also carries the slice's id pairs and how many of its texts hold each.
    """
    aligner = _shared_aligner(byte_level, pieces)
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            filled = pc.fill_null(pc.not_equal(texts, ""), False)
            text_of, which, words = aligner.align(texts.filter(filled))
            text_of = np.flatnonzero(filled.to_numpy(zero_copy_only=False))[text_of]
            names, bounds = which.tolist(), np.searchsorted(text_of, np.arange(len(texts) + 1)).tolist()
            digests = [hashlib.sha256(b"".join([words.spelled[w] for w in names[a:b]])[:-1]).hexdigest() if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

            pairs, pair = np.unique(words.pairs, return_inverse=True)
            links = pair[expand((np.cumsum(words.n_pairs) - words.n_pairs)[which], words.n_pairs[which])]
            held, times = np.unique(np.repeat(text_of, words.n_pairs[which]) * max(1, len(pairs)) + links, return_counts=True)
            holder, pair = held // max(1, len(pairs)), held % max(1, len(pairs))
            per_text = np.bincount(holder, minlength=len(texts))
            counts = [np.bincount(text_of, weights=of_word[which], minlength=len(texts)).astype(np.int64) for of_word in (words.n_a, words.n_b, words.n_groups, words.n_pairs)]
            first = np.where(np.arange(len(texts)) == 0, len(pairs), 0)
            columns = [
                np.repeat(part.column("row")[0].as_py(), len(texts)), part.column("doc_id"), *counts, digests,
                lists(pair, per_text), lists(times, per_text), lists(pairs, first), lists(np.bincount(pair, minlength=len(pairs)), first),
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _ALIGNED_NAMES)


_ALIGNED = (
    "slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "held array<bigint>, times array<bigint>, pairs array<bigint>, documents array<bigint>"
)
_ALIGNED_NAMES = [column.split()[0] for column in _ALIGNED.split(", ")]
_OUT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Add up what the id pairs of each text of a slice count in the whole corpus."""
    place = known["place"].to_numpy()
    held, times = (texts[name].combine_chunks() for name in ("held", "times"))
    holder = np.repeat(np.arange(len(texts)), pc.list_value_length(held).to_numpy())
    pair, times = held.flatten().to_numpy(), times.flatten().to_numpy()
    for name, of_pair in (("n_best", "best"), ("count_sum", "count")):
        values, total = np.zeros(len(place), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        values[place] = known[of_pair].to_numpy()
        np.add.at(total, holder, times * values[pair])
        texts = texts.append_column(name, pa.array(total))
    return texts.select([column.split()[0] for column in _OUT.split(", ")])


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of two tokenizers in every text (doc_id, text).

    ``byte_level`` is the JSON of a byte-level tokenizer (A) and ``pieces`` a
    sentencepiece model (B) that puts a blank before a text; A reads the text
    with that blank. Byte offsets where tokens of both end cut the tokens into
    groups; every A and B token of a group are linked.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to
    the B tokens that most documents link with the A token, ties included),
    count_sum (over links, in how many documents the two ids are linked) and
    groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3``. Null and empty texts,
    and texts that either tokenizer cannot spell byte for byte, have no tokens:
    zeros and an empty digest. Repeated rows and null ids count like others.

    Texts are handled in slices of about 4 MB. A slice asks for each of its id
    pairs once, so very common pairs do not multiply with the documents. Every
    stored row is one text, so no task holds more than a slice at once.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    aligned = stored(texts.mapInArrow(lambda batches: _alignments(batches, byte_level, pieces), _ALIGNED), "alignments")
    asked = aligned.select("slice", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held")).select("slice", "place", "held.pairs", "held.documents")
    counts = stored(asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("count")), "pair-counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))
    judged = counts.withColumn("a", a).join(most, "a").select(F.col("pair").alias("pairs"), "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    known = asked.join(judged, "pairs").select(F.col("slice").alias("asked_by"), "place", "count", "best")
    return aligned.drop("pairs", "documents").groupBy("slice").cogroup(known.groupBy("asked_by")).applyInArrow(_score, _OUT)
