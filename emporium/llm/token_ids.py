"""Token ids of many texts, encoding each distinct word of a task once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from emporium.llm.texts import expand

WORDS_KEPT = 1_000_000
WORDS_AT_ONCE = 1_000
#: ASCII punctuation that ends a word after a Latin letter. Some other letters take accents apart, which join the
#: punctuation. A special token ends in "|>", so it is never cut.
CLOSING_MARKS = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([!-/:-@\[-`{}~]+)(\s|$)"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case and cuts words from punctuation.

    Such a tokenizer gives a text the ids of its words one after another, so
    ids are kept per word, and punctuation at a word's end is a word of its
    own. At most ``words_kept`` words are kept, about 200 bytes each, then the
    memory starts anew.
    """

    def __init__(self, tokenizer: str, words_kept: int = WORDS_KEPT):
        self.words_kept = words_kept
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters and each word's end among them, from one text of all words.

        Every word has at least one id that ends a word. If there are more of
        those than words, some word is cut further, and each is encoded alone.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_alone(words)

    def _encode_alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter((i for ids in encoded for i in ids), np.uint32), np.cumsum([len(ids) for ids in encoded], dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words; spellings of an ASCII word that differ in case share them."""
        spelled = {w: w.lower() if w.isascii() and "<|" not in w else w for w in words}
        new = [w for w in dict.fromkeys(spelled.values()) if w not in self.places]
        letters, others = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        all_ids, all_ends, last = [self.ids], [self.ends], self.ends[-1]
        for group, encode in ((letters, self._encode_together), (others, self._encode_alone)):
            for i in range(0, len(group), WORDS_AT_ONCE):
                ids, ends = encode(group[i : i + WORDS_AT_ONCE])
                all_ids.append(ids)
                all_ends.append(last + ends)
                last += len(ids)
        self.places.update(zip(letters + others, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
        self.places.update((w, self.places[plain]) for w, plain in spelled.items())
        self.ids, self.ends = np.concatenate(all_ids), np.concatenate(all_ends)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the n + 1 bounds of the texts. Null is empty."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), CLOSING_MARKS, r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in self.places]
        if len(self.places) + len(new) > self.words_kept:
            self.forget()
            new = words
        if new:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        lengths = self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = before[split.offsets.to_numpy() - split.offsets[0].as_py()] + np.arange(len(texts) + 1)
        out = np.empty(bounds[-1], dtype="<u4")
        own = np.ones(len(out), dtype=bool)
        own[bounds[1:] - 1] = False
        out[own] = self.ids[expand(self.ends[place], lengths)]
        out[~own] = end_id
        return out, bounds


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, words_kept: int = WORDS_KEPT) -> WordEncoder:
    """The encoder of this worker process; later tasks find the words that earlier ones met."""
    return WordEncoder(tokenizer, words_kept)


def read_tokenizer(path: str) -> str:
    """The contents of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
