import random
import re

from emporium.llm.components import components
from emporium.llm.near_duplicates import near_duplicate_groups
from tests.llm.conftest import ODD_TEXTS, documents, prose


def brute_force(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_groups_equal_all_pairs(spark):
    """A group of edited copies around one text, exact copies, and odd texts."""
    rng = random.Random(5)
    base = prose(9, 150).split()
    texts = list(ODD_TEXTS)
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    found = near_duplicate_groups(documents(spark, texts), shingle_words=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == brute_force(texts, 3, 85)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (7, "d e f"), (None, "a b c")], "doc_id bigint, text string")
    assert sorted((r.id or -1, r.component) for r in near_duplicate_groups(rows).collect()) == [(-1, 7), (7, 7), (7, 7), (7, 7)]


def test_components_of_star_chain_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(50, i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (200, 201), (201, 200), (300, 300)], "a bigint, b bigint")
    expected = {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 51)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in components(links).collect()} == expected
