"""Quality rules, secrets, toxicity, repeated passages and web archives."""

import hashlib
from collections import Counter

from emporium.llm.quality import judge_quality
from emporium.llm.secret_scan import find_secrets
from emporium.llm.toxicity import score_toxicity, train_toxicity
from emporium.llm.web_archive import read_captures, write_archive
from emporium.session import new_work_dir
from tests.llm.conftest import ODD_TEXTS, documents, prose


def repeated_words(words):
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_quality_measures_and_verdict(spark):
    good = [prose(i, 90).replace("7", "").replace("1", "") for i in range(40)]
    bad = [" ".join(f"{w}###" for w in prose(i, 90).split()) for i in range(50, 58)]
    texts = [*ODD_TEXTS, "x y z " * 40, "a\nb\n\na \na\n", *good, *bad]
    rows = {r.record.doc_id: r for r in judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").replace(" ", "_").split()
        measures = rows[i].measures
        assert (measures.n_words, measures.word_chars, measures.n_repeat_words) == (len(words), sum(map(len, words)), repeated_words(words))
    assert [rows[10].base_failed, rows[0].base_failed, rows[0].kept] == [True, True, False]
    assert rows[11].measures.n_dup_lines == 1
    first = len(texts) - 48
    assert all(rows[first + i].kept for i in range(40)) and not any(rows[first + 40 + i].kept for i in range(8))
    assert judge_quality(documents(spark, [])).count() == 0


def test_secrets_are_told_from_copied_examples(spark):
    """The credentials are made up for this test."""
    own, example = "q7Zk2LmX9vBt4RwY8nHc3", "Ex4mpleKey0fTheD0cs9Xy7"
    texts = [None, "", f"key {own} end", "password: short token=token=abcdefgh", 'é API_KEY = "abc123"', "AKIA" + "Z9" * 8, "f" * 24, "secret=token: abcdefgh"]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(10 + i, f"see {example}", "a", f"owner{i}") for i in range(5)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, secrets string, source string"))
    spans = {r.record.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in found.collect()}
    assert spans[2] == [(4, 3, 4 + len(own))] and all(not spans[i] for i in (0, 1, 10, 14))
    assert spans[3] == [(16, 0, 36)]  # the value runs on over the second name, as "=" may be part of one
    assert spans[4] == [(2, 0, 19)] and spans[5] == [(0, 1, 20)] and spans[6] == [(0, 2, 24)]
    assert spans[7] == []  # the first value is too short, and its text is used up


def test_a_secret_of_one_owner_stays_live_in_many_copies(spark):
    """The credential is made up for this test."""
    rows = [(i, "key q7Zk2LmX9vBt4RwY8nHc3 end", "one") for i in range(30)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(found) == 30 and all([(s.start, s.live) for s in r.secrets] == [(4, True)] for r in found)


def test_toxicity_on_held_out_texts_and_exchanged_groups(spark):
    """Insults and group names are made up or plain words; only the insult decides."""
    texts = [f"{prose(i, 40)} {'blorg' if i % 3 == 0 else 'fine'} {'muslim' if i % 3 == 0 and i % 2 else ''}" for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = train_toxicity(documents(spark, texts), labels)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), model).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300))
    neutral = {r.doc_id: r.score for r in score_toxicity(documents(spark, ["fine muslim people", "fine christian people", "fine"]), model).collect()}
    assert abs(neutral[0] - neutral[1]) < 0.05 and max(neutral.values()) < 0.3
    untaught = train_toxicity(documents(spark, texts), labels.where("false"))
    assert {r.score for r in score_toxicity(documents(spark, [None, "x"]), untaught).collect()} == {0.5}


def test_toxicity_of_rare_forms_of_one_word(spark):
    """The stem and its endings are made up; no full word stands in more than a few texts."""
    forms = lambda i: " ".join(f"drüx{w}" for w in prose(1000 + i, 2 if i % 4 == 0 else 0).split())
    texts = [f"{prose(i, 40)} {forms(i)} {prose(500 + i, 10)}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), train_toxicity(documents(spark, texts), labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))


def test_archive_gives_back_pages_and_refers_copies_to_the_first(spark):
    long = "<p>é</p>" * 20
    pages = [(3, "http://www.b.example/x?y=1#z", long), (1, "https://a.example", long), (2, None, ""), (4, "http://u@a.example:80/\n", None), (5, "not a url", "short"), (6, "http://www.b.example/x?y=1", "short"), (None, "http://c.example", long)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    index = write_archive(table, new_work_dir(spark, "archive-test"))
    rows = {r.page_id: r for r in read_captures(index, table).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        revisit = page_id == 3
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 1, None) if revisit else ("response", None, payload))
    assert read_captures(index, spark.createDataFrame([(9, "http://nowhere.example")], "page_id bigint, url string")).count() == 0
    assert read_captures(write_archive(table.where("false"), new_work_dir(spark, "archive-test")), table).count() == 0
