"""Validation queries over the raw file lines in the ``export_lines`` table."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonkeep.session import run_in_parallel
from seasonkeep.sources import feeds
from seasonkeep.sources.feeds import FEEDS, Feed
from seasonkeep.sources.inputs import read_table


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file and report which would fail a strict load and why."""
    return _union_feed_reports(spark, data_dir, feeds.file_report)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a load would quarantine, with file name and reason, to report upstream."""

    def find_malformed_lines(
        lines: DataFrame, header_lines: DataFrame, feed: Feed
    ) -> DataFrame:
        headers = feeds.file_headers(header_lines, feed)
        return feeds.malformed_lines(feeds.parse_lines(lines, headers, feed))

    return _union_feed_reports(spark, data_dir, find_malformed_lines)


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, DataFrame, Feed], DataFrame],
) -> DataFrame:
    def build_feed_report(feed: Feed) -> DataFrame:
        lines = read_table(spark, data_dir, "export_lines").filter(
            col("feed") == feed.name
        )
        return report(lines, lines.filter("line_no = 1"), feed)

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, build_feed_report, FEEDS.values())
    )
