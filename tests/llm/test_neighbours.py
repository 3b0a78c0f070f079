"""Each document beside the next one, against sorting all of them."""

import pytest

from orderlake.llm import neighbours


@pytest.mark.parametrize("ids", [
    range(200), [k * k for k in range(60)], [1, 2, 3, 10**17], [2**62 + k for k in range(40)] + [-2**62], [7],
], ids=["dense", "sparse", "one far away", "equal as floating point numbers", "single"])
def test_every_document_meets_the_next(spark, ids):
    ids = sorted(ids)
    docs = spark.createDataFrame([(k, f"text {k}", "x") for k in ids], "doc_id long, text string, next string")
    found = neighbours.with_next(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.text, r.next) for r in found) == [
        (k, f"text {k}", f"text {after}") for k, after in zip(ids, ids[1:] + ids[:1], strict=True)]


def test_rows_without_an_id_and_repeated_ids(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "c"), (3, None), (None, "d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = neighbours.with_next(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(k), t or "") for k, t in rows)
    after = {(r.doc_id, r.text): r.next for r in found}
    assert after[3, ""] == "a" and after[None, "d"] is None and after[None, ""] is None
    assert sorted(r.next for r in found if r.doc_id in (1, 2)) == ["", "b", "b", "c"]
    assert neighbours.with_next(docs.limit(0)).count() == 0
    assert neighbours.with_next(docs.where("doc_id is null")).count() == 2
