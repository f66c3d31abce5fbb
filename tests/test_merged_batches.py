import os

from vitrine.sources.tables import merge_batch, merged_totals

SCHEMA = "day string, seller long, impression_count long, click_count long"


def test_batches_in_any_order_replayed_and_after_a_crash(spark, scratch):
    path = os.path.join(scratch, "totals")
    batches = {3: [("a", 1, 5, 0), ("a", None, 1, 1)], 1: [("a", 1, 7, 2), ("b", 2, 1, 0)], 2: [("b", 2, 4, 4), ("a", None, 1, 0)]}
    assert merged_totals(spark, path, SCHEMA).count() == 0
    # An attempt that stopped half-way leaves files without the mark of completion.
    spark.createDataFrame(batches[1], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch-1-0")
    taken = [merge_batch(spark, path, spark.createDataFrame(batches[k], SCHEMA), k) for k in (3, 1, 3, 2, 1)]
    assert taken == [True, True, False, True, False]
    found = {tuple(r) for r in merged_totals(spark, path, SCHEMA).collect()}
    assert found == {("a", 1, 12, 2), ("a", None, 2, 1), ("b", 2, 5, 4)}
