import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emporium.llm.packing import pack_documents, pack_histogram
from emporium.llm.repair import Grammar, compress
from emporium.llm.token_counts import TokenCounter
from emporium.llm.token_files import Shard, read_token_files, write_token_files
from emporium.llm.token_ids import WordEncoder
from emporium.llm.storage import read_file
from emporium.session import new_work_dir
from tests.llm.conftest import ODD_TEXTS, documents


def encoded(tokenizer, texts, end_id):
    whole = Tokenizer.from_str(tokenizer)
    return [np.array([*whole.encode(t or "", add_special_tokens=False).ids, end_id], dtype="<u4") for t in texts]


def test_words_kept_apart_give_the_ids_of_whole_texts(tokenizer):
    odd = ["J\u030c İ. ΑΣ. \u0958, क़क़", "<|ENDOFTEXT|> foo<|endoftext|>!! x|> ", "It's DOGS'S dogs' we'LL. 12a3.", "a\u0085b \x1cy e\u0301.", None, ""]
    rng = random.Random(5)
    odd += ["".join(rng.choices("aAjJİΣς'.,!|<> \n\u030csStT1\u00a0é日", k=rng.randrange(60))) for _ in range(2000)]
    ids, bounds = WordEncoder(tokenizer).encode(pa.array(odd), 1)
    for text, own, a, b in zip(odd, encoded(tokenizer, odd, 1), bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == own.tolist(), text


def test_pieces_cover_every_id_once_and_fill_sequences(spark, tokenizer):
    ids = encoded(tokenizer, ODD_TEXTS, 1)
    rows = pack_documents(documents(spark, ODD_TEXTS), tokenizer).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [(covered[i], len(ids[i])) for i in range(len(ids))] + [(s, None) for s in sequences.values()]:
        ends = [0, *(start + length for start, length in sorted(parts))]
        assert [start for start, _ in sorted(parts)] == ends[:-1] and (ends[-1] == total if total else ends[-1] <= 2048)


def test_histogram_packing_places_every_length():
    counts = {2048: 3, 1500: 7, 700: 5, 500: 9, 48: 20, 1: 1000}
    placed = defaultdict(int)
    patterns = pack_histogram(counts, 2048)
    for number, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += number
    assert placed == counts and sum(n for n, _ in patterns) <= 1.1 * sum(k * v for k, v in counts.items()) / 2048 + 1


def test_token_files_give_back_every_document(spark, tokenizer):
    shards, folder = write_token_files(documents(spark, ODD_TEXTS), tokenizer, new_work_dir(spark, "token-test"))
    ids, start = encoded(tokenizer, ODD_TEXTS, 2), 0
    rows = {r.doc_id: r for r in read_token_files(shards, folder).collect()}
    for i, expected in enumerate(ids):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(expected), zlib.crc32(expected))
        start += len(expected)
    for row in shards.collect():
        shard = Shard(read_file(folder, row.file))
        assert all((shard.document(i) == ids[name]).all() for i, name in enumerate(shard.names))
    empty, folder = write_token_files(documents(spark, []), tokenizer, new_work_dir(spark, "token-test"))
    assert read_token_files(empty, folder).count() == 0


def test_grammar_shrinks_repeats_and_restores_them():
    ids = np.array(([5, 6, 7, 8] * 300 + [9] * 301 + [2]) * 2, dtype="<u4")
    ends = np.flatnonzero(ids == 2) + 1
    symbols, bounds, rules = compress(ids, ends, 100, min_count=4)
    grammar = Grammar(rules, 100)
    assert len(symbols) < len(ids) / 4 and (grammar.expand(symbols) == ids).all()
    assert (grammar.expand(symbols[bounds[1] :]) == ids[ends[0] :]).all()


def test_token_counts_follow_the_best_segmentation():
    pieces = {"▁": -3.0, "▁a": -1.0, "b": -2.0, "ab": -2.5, "▁ab": -4.0, "c": -1.0}
    counter = TokenCounter(pieces)
    counter.learn(["ab", "abc", "a", "aé"])
    assert counter.known == {"a": 1, "ab": 2, "abc": 3, "aé": 3}
