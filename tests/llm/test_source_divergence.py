import re
from collections import Counter, defaultdict

from emporium.llm.source_divergence import source_divergence
from tests.llm.conftest import DOCS, prose


def brute_force(rows, least, top):
    """Shares and their differences, written out for every source, peer and term."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(c.lower() if c.isascii() else c for c in word) for word in words]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    kept = {lang: sorted(t for t, n in found.items() if n >= least) for lang, found in documents.items()}
    share = lambda n, total, terms: 1 + 10**9 * (n + 5) // (total + 5 * len(terms))
    p = {}
    for (lang, source), found in counts.items():
        total = sum(found[t] for t in kept[lang])
        p[lang, source] = {t: share(found[t], total, kept[lang]) for t in kept[lang]}
    for (lang, source), own in p.items():
        of_lang = {t: sum(found[t] for (other, _), found in counts.items() if other == lang) for t in kept[lang]}
        usual = {t: share(n, sum(of_lang.values()), kept[lang]) for t, n in of_lang.items()}
        pairs = [(-sum(abs(own[t] - peer[t]) for t in own), name.encode()) for (other, name), peer in p.items() if other == lang and name != source]
        terms = [(usual[t] - own[t], t.encode()) for t in own if counts[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_equals_every_pair_and_term_written_out(spark):
    texts = [f"{prose(i % 9, 60)} The the ÉÉ étage É{'x' * (i % 3)}a b2b {'zz ' * (i % 4)}" for i in range(60)]
    rows = [(i, text, ("en", "fr", None)[i % 3], (f"s{i % 5}", "s0", "ß", None)[i % 4], None) for i, text in enumerate(texts)]
    rows += [(None, None, "en", "silent", None), (1, "", "de", "alone", None), (2, "w", "de", "", None), (2, "w", "de", "", None)]
    found = source_divergence(spark.createDataFrame(rows, DOCS), min_documents=4, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, 4, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
