"""Parse the feed of individual project records, which has at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.json_fallback import to_record
from recordfold.functions.json_values import (
    RECORD,
    PathReader,
    extract_from_json,
    with_parsed_json,
)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_no`. Duplicates are dropped both before and after the shuffle."""
    return feed.dropDuplicates(["delivery_no"])


def parse_bodies(deliveries: DataFrame) -> DataFrame:
    """Add `is_json` (true for valid JSON, else null) and `record` (set if `body` is an object)."""

    def extract_record(read: PathReader) -> Column:
        return F.struct(F.lit(True).alias("is_json"), read("", RECORD).alias("record"))

    return with_parsed_json(
        deliveries,
        F.col("body"),
        lambda body: extract_from_json(body, extract_record),
        lambda value: (True, to_record(value)),
    )


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Return deduplicated deliveries whose `body` is a JSON object, replacing it with `record`."""
    parsed = parse_bodies(deduplicate_deliveries(feed))
    return parsed.filter(F.isnotnull("record")).drop("body", "is_json")
