"""Stages of the cleaning pipeline."""

from corpus_pipeline import keep_one_of_each_group
from tests.llm.conftest import DOCS, prose


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    shared = prose(5, 80)
    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (7, prose(3, 80)), (7, prose(3, 80)), (None, shared), (9, shared), (8, shared), (None, ""), (None, None), (4, " ")]
    docs = spark.createDataFrame([(i, text, None, "s", None) for i, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, "").collect()]
    expected = [rows[0], rows[1], rows[2], (8, shared), *rows[7:]]
    assert sorted(kept, key=str) == sorted(expected, key=str)
