import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from emporium.llm.token_alignment import _alignments, align_tokens
from tests.llm.conftest import documents, prose


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def spelled_out(texts, byte_level, pieces):
    """Groups and links of each text, found token by token. Byte-level tokens are spelled by the places they cover."""
    a, b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(others)}
    spell_b = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    out = []
    for text in texts:
        own = a.encode(f" {text}", add_special_tokens=False) if text else None
        left = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(own.ids, own.tokens, strict=True)] if text else []
        right = [(i, spell_b(b.id_to_piece(i))) for i in b.encode(text)] if text else []
        if text and any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
            left = right = []
        groups, i, j = [], 0, 0
        while i < len(left):
            one, two = [left[i]], [right[j]]
            i, j = i + 1, j + 1
            while (sizes := [sum(len(t) for _, t in side) for side in (one, two)])[0] != sizes[1]:
                if sizes[0] < sizes[1]:
                    one.append(left[i])
                    i += 1
                else:
                    two.append(right[j])
                    j += 1
            groups.append(([x for x, _ in one], [x for x, _ in two]))
        out.append((len(left), len(right), groups))
    return out


def test_equals_token_by_token_alignment(spark, files):
    texts = [None, "", " ", "a", "two  blanks \n\n and\ttabs ", "Ünïcode日本語 👩‍👩‍👧 é", "<|endoftext|> <s> <0x41> </s>", "not ▁ spelled", "x" * 3000, prose(3, 4000)]
    texts += [prose(i % 7, 40) + " the counterrevolutionaries' well-being" for i in range(30)] + ["  lead", "trail  "]
    expected = spelled_out(texts, *files)
    pairs = [Counter((a, b) for own, other in groups for a in own for b in other) for _, _, groups in expected]
    count = Counter(p for found in pairs for p in found)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = {r.doc_id: r for r in align_tokens(documents(spark, texts).repartition(3), *files).collect()}
    assert len(rows) == len(texts) and expected[7] == (0, 0, [])
    for i, (n_a, n_b, groups) in enumerate(expected):
        spelled = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        best = sum(n for (a, b), n in pairs[i].items() if count[a, b] == most[a])
        total = sum(n * count[p] for p, n in pairs[i].items())
        assert tuple(rows[i]) == (i, n_a, n_b, len(groups), pairs[i].total(), best, total, digest), texts[i]


def test_repeated_rows_and_empty_table(spark, files):
    rows = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (None, "one", 5), (2, None, 5)], "doc_id bigint, text string, pairs int")
    found = sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in align_tokens(rows, *files).collect())
    assert found == [(0, 1, 3), (1, 2, 5), (1, 2, 5), (2, 0, 0)]
    assert align_tokens(rows.where("false"), *files).count() == 0


def test_every_aligned_text_is_a_row_of_its_own(files):
    """A slice of many texts in one row would grow with them, and readers hold thousands of rows at once."""
    texts = [prose(i, 40) for i in range(200)]
    batch = pa.RecordBatch.from_pydict({"row": range(200), "doc_id": range(200), "text": texts})
    aligned = pa.Table.from_batches(_alignments([batch], *files))
    assert aligned["doc_id"].to_pylist() == list(range(200)) and set(aligned["slice"].to_pylist()) == {0}
    assert [len(pairs) > 0 for pairs in aligned["pairs"].to_pylist()] == [True] + [False] * 199
