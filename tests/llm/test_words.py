import re

import numpy as np
import pyarrow as pa

from emporium.llm.texts import HASHED_AT_ONCE, SPACED, Words, split_words


def test_hashes_depend_on_the_word_alone():
    """Words longer than what is hashed at once, and words that lie across its borders, hash like their copies elsewhere."""
    long = "xY" * HASHED_AT_ONCE
    texts = ["a Bc", None, f"{long} bc {'q ' * (HASHED_AT_ONCE // 2)}bc {long.lower()}", "", f"{long[:-1]}z bC A"]
    words = split_words(pa.array(texts), SPACED)
    plain = [w.lower() for t in texts for w in re.findall(r"\S+", t or "")]
    hashes = words.hashes()
    assert len(hashes) == len(plain) and len(set(hashes)) == len(set(plain))
    assert len(set(zip(hashes, plain, strict=True))) == len(set(plain))
    twice = Words(words.data, words.offsets, np.tile(words.starts, 2), np.tile(words.ends, 2), words.first)
    assert (twice.hashes() == np.tile(hashes, 2)).all()
