"""Edited benchmark passages.  The texts are made up for these tests."""

from carelog.llm import decontaminate

ITEM = [f"t{k}" for k in range(20)]


def test_edited_passages_are_listed(spark):
    replaced = [w if k % 6 else "new" for k, w in enumerate(ITEM)]
    longer = [*ITEM[:5], "or", *ITEM[5:10], "so", *ITEM[10:]]
    common = ITEM[::-6] + ITEM[-2::-6] * 4
    texts = [" ".join(words) for words in (ITEM, replaced, longer, ITEM[::-1], common)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(ITEM))], "item_id long, text string")
    rows = decontaminate.contamination(docs, items, slop=3).orderBy("doc_id").collect()
    assert [(r.items, r.near_items) for r in rows] == [
        (["5"], []), ([], ["5"]), ([], ["5"]), ([], []), ([], [])]
    assert [r.contaminated for r in rows] == [True, False, False, False, False]


def test_postings_in_between_hide_no_pair(spark):
    rows = [(1, 7, 1, 1, 0, 10), (1, 7, 1, 1, 9, 11), (1, 7, 1, 1, 2, 13)]
    aligned = spark.createDataFrame(
        rows, "doc_id long, text_key long, item long, item_id long, q int, pos int").selectExpr(
        "*", "pos - q AS shift")
    found = decontaminate.proximities(aligned, 3, 13).collect()
    assert [(r.first, r.last) for r in found] == [(10, 13)]
