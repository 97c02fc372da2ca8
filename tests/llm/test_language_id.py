import random

from emporium.llm.language_id import predict_languages, train_languages
from tests.llm.conftest import documents

#: Made-up words with the endings and little words of four languages.
SOUNDS = {
    "en": ("the of and to in is with", "tion ing ness th wh ould"),
    "de": ("der die und das nicht mit ist", "ung keit sch cht ßen ä"),
    "fr": ("le la des une est dans qui", "eau tion ment é è aux"),
    "es": ("el los una que con por las", "ción ado ñ ar ía mente"),
}


def spoken(lang, seed, n):
    rng = random.Random(f"{lang}{seed}")
    small, parts = (s.split() for s in SOUNDS[lang])
    return " ".join(rng.choice(small) if rng.random() < 0.4 else rng.choice("bdlmrst") + rng.choice("aeiou") + rng.choice(parts) for _ in range(n))


def test_held_out_texts_of_related_languages(spark):
    langs = list(SOUNDS)
    rows = [(i, spoken(langs[i % 4], i, 30), langs[i % 4] if i < 200 else None, "x") for i in range(400)]
    rows += [(None, "unnamed", "xx", "x"), (5, None, "en", "x"), (6, "", "fr", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lang_pred string")
    found = {r.doc_id: r for r in predict_languages(docs.where("doc_id >= 200"), train_languages(docs)).collect()}
    assert sum(found[i].lang_pred == langs[i % 4] for i in range(200, 400)) >= 196
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_few_languages(spark):
    odd = documents(spark, [None, "", " 12 !?", "é", "the house", "the house" * 9000])
    of = lambda model: [(r.lang_pred, r.score > 0) for r in sorted(predict_languages(odd, model).collect())]
    none = train_languages(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string"))
    assert of(none) == [("und", False)] * 6
    one = train_languages(spark.createDataFrame([(1, "a", "en"), (1, "a", "en")], "doc_id bigint, text string, lang string"))
    assert of(one) == [("und", False)] * 3 + [("en", True)] * 3
    assert predict_languages(odd.where("false"), one).count() == 0
