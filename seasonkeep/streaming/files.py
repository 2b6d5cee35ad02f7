"""Streaming ingestion of raw feed files."""

from pyspark.sql import DataFrame

from seasonkeep.session import cached
from seasonkeep.sources import feeds
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import LandingZone, for_each_batch


def stream_feed_files(
    warehouse: Warehouse, landing: LandingZone, feed: feeds.Feed
) -> DataFrame:
    """Append rows from new files to the feed's typed table and quarantine malformed lines.

    Uses the same parsing rules as the batch load. Each file is ingested exactly once.
    """
    table = warehouse.table(feed.name, feed.schema)
    quarantine = warehouse.quarantine(feed.name)

    def load_batch(lines_df: DataFrame, tag: str) -> None:
        headers = feeds.file_headers(feeds.first_lines(lines_df), feed)
        with cached(feeds.parse_lines(lines_df, headers, feed)) as parsed_df:
            quarantine.append(feeds.malformed_lines(parsed_df), tag)
            table.append(feeds.typed_rows(parsed_df, feed), tag)

    reader = warehouse.spark.readStream.schema(feeds.TEXT_SCHEMA)
    text_stream = reader.options(**feeds.TEXT_OPTIONS, **landing.options).text(
        landing.folder
    )
    for_each_batch(
        warehouse, f"{feed.name}_files", feeds.with_file_names(text_stream), load_batch
    )
    return table.read()
