"""Tests that shuffle files are deleted as soon as a step's output is written."""

from starcast.storage import prompt_shuffle_cleanup, stage
from tests.support import leaving_no_shuffle_files


def test_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_context = prompt_shuffle_cleanup(spark)
    first_context.__enter__()
    with prompt_shuffle_cleanup(spark), leaving_no_shuffle_files(spark):
        first_context.__exit__(None, None, None)
        stage(spark.range(100).repartition(3), "rows")
    assert spark.conf.get(conf_key) == original_value
