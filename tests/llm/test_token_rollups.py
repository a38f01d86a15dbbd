"""Totals after signed batches, and batches sent twice."""

from lapsewatch.llm.token_rollups import commit_batch, rank_files, totals
from lapsewatch.session import new_run_dir

CHANGES = "text string, source string, lang string, sign int, doc_id long"


def test_batches_add_up_once(spark):
    files, store = rank_files(versions=("byte_bpe_50k",)), new_run_dir(spark, "rollup-test")
    assert totals(spark, store).count() == 0
    load = spark.createDataFrame([("one two three", "a", "en", 1, 1), ("four", "a", "en", 1, 2),
                                  (None, None, "en", 1, 3), ("gone", "b", None, 1, 4)], CHANGES)
    assert commit_batch(load, store, "1", files)
    change = spark.createDataFrame([("one two three", "a", "en", -1, 1), ("one", "a", "en", 1, 1),
                                    ("gone", "b", None, -1, 4)], CHANGES)
    assert commit_batch(change, store, "2", files)
    assert not commit_batch(change, store, "2", files)
    rows = {(r.source, r.lang): (r.documents, r.tokens) for r in totals(spark, store).collect()}
    assert rows[None, "en"] == (1, 0) and ("b", None) not in rows
    assert rows["a", "en"][0] == 2 and 2 <= rows["a", "en"][1] <= 4
