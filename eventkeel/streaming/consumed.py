"""Which record offsets have been consumed, as bitmaps.

A bitmap covers a bucket of 32,768 offsets of one topic partition, whatever gaps
there are between them.  Buckets are grouped into spans by which the table of
bitmaps is partitioned, so a batch reads and writes only what lies near its own
offsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = ["topic", "partition", "bucket"]
_SPAN_BITS = 5  # buckets in a span


def _placed(records: DataFrame) -> DataFrame:
    bucket = F.bitmap_bucket_number("offset")
    return records.withColumns({"bucket": bucket, "span": F.shiftright(bucket, _SPAN_BITS)})


def bitmaps(records: DataFrame) -> DataFrame:
    """The offsets of ``records``: topic, partition, bucket, span, bits."""
    return _placed(records).groupBy(*_KEY, "span").agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))


def merged(consumed: DataFrame) -> DataFrame:
    """One bitmap per bucket."""
    return consumed.groupBy(*_KEY, "span").agg(F.bitmap_or_agg("bits").alias("bits"))


def not_consumed(records: DataFrame, consumed: DataFrame) -> DataFrame:
    """``records`` whose offset is in none of the bitmaps ``consumed``."""
    placed = _placed(records)
    # One number for about a million offsets: a short list, which prunes the partitions of the table.
    spans = [row.span for row in placed.select("span").distinct().collect()]
    near = merged(consumed.where(F.col("span").isin(spans))).drop("span")
    position = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(byte, (position % 8).cast("int")), F.lit(0)) == 1
    return placed.join(near, _KEY, "left").where(~seen).select(*records.columns)
