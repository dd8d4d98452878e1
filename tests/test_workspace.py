"""Jobs write under the session's checkpoint folder, each run in a folder of its own."""

from __future__ import annotations

from hackney.sources.workspace import checkpoint_root


def test_checkpointed_results_keep_their_rows(spark):
    checkpoint_root(spark)
    df = spark.range(0, 100).selectExpr("id", "id * 2 AS twice").orderBy("id")
    stored = df.checkpoint(eager=True)
    assert [tuple(r) for r in stored.collect()] == [(i, 2 * i) for i in range(100)]
