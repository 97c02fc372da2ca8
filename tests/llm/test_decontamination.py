import re

from emporium.llm import decontamination
from emporium.llm.decontamination import find_phrases
from emporium.llm.spans import replace_spans
from tests.llm.conftest import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, width=10):
    out = []
    for text in texts:
        found, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for i in range(max(1, len(item) - width + 1)) if item else ():
                window = item[i : i + width]
                for at in range(len(found) - len(window) + 1):
                    if found[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names |= {str(name)} if name is not None else set()
        out.append((len(found), len(hit), sorted(names)))
    return out


def test_hits_equal_a_plain_search_in_one_or_many_passes(spark, monkeypatch):
    item = prose(3, 30)
    items = [(1, item), (2, prose(4, 12)), (3, "One, TWO"), (4, None), (5, "..."), (None, "é"), (1, item)]
    texts = [*ODD_TEXTS, f"{prose(5, 40)} {item.upper()}. {prose(6, 9)}", item[: len(item) // 2], f"{prose(4, 12)} {prose(4, 12)}"]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for limit in (decontamination.PHRASE_BLOCK_BYTES, 100):
        monkeypatch.setattr(decontamination, "PHRASE_BLOCK_BYTES", limit)
        found = sorted(find_phrases(documents(spark, texts), table).collect(), key=lambda r: r.record.doc_id)
        assert [(r.found.n_words, r.found.n_hit, sorted(r.found["items"])) for r in found] == brute_force(texts, items)


def test_spans_cut_the_passage_and_nothing_else(spark):
    item = prose(3, 30)
    docs = documents(spark, [f"é before {item} after", "clean text"])
    found = find_phrases(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    cut = found.select("record.doc_id", replace_spans(found["record.text"], found["found.spans"], "").alias("text"))
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "é before  after", 1: "clean text"}
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.found.n_hit for r in find_phrases(docs, nothing).collect()] == [0, 0]
