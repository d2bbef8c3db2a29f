import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies

# Texts made up for the tests.
FIRST, SECOND, THIRD = (" ".join(f"{word}{n}" for n in range(40)) for word in ("apple", "river", "stone"))


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_copies_with_missing_or_repeated_ids(spark, stage):
    rows = [(None, FIRST), (None, FIRST), (None, SECOND), (7, SECOND), (8, THIRD), (8, THIRD), (None, THIRD), (8, FIRST + " " + SECOND)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in stage(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, FIRST), (7, SECOND), (8, THIRD), (8, FIRST + " " + SECOND)], key=str)


def test_an_id_kept_for_one_text_only(spark):
    docs = spark.createDataFrame([(5, FIRST), (5, SECOND), (9, SECOND.upper())], "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_copies(spark, docs, "").collect())) == [(5, FIRST), (9, SECOND.upper())]
