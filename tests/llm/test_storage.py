"""Tests that intermediate tables remain readable after shuffle cleanup."""

from hemicycle.llm.storage import store_and_clean_shuffles


def test_shuffle_cleanup_preserves_table_and_session_state(spark):
    stored_df = store_and_clean_shuffles(spark.range(100).repartition(3).distinct())
    assert [stored_df.count() for _ in range(2)] == [100, 100]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert not spark.sparkContext.getJobTags()
