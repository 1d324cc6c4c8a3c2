"""Carry-forward (as-of) lookups over ordered events, split so no key sits in one task.

Each event may write some fields (a non-null struct holds the written value,
so writing a null is still a write) and every event reads the latest write
of each field at or before it, within its key. A plain window over the key
would put all of one key's events in one task; here events are cut into
buckets of `bucket_width` sequence numbers:

1. per (key, bucket), the last write of each field (partial aggregation);
2. per key, the value carried into each bucket from earlier buckets
   (a window over one row per bucket, so it stays small);
3. per (key, bucket), a running window over the bucket's own events,
   falling back to the carried value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def carry_forward(events: DataFrame, keys: list[str], seq: str, fields: list[str],
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Replaces each field column by its latest non-null value at or before the row's `seq`."""
    b = events.withColumn("_bucket", F.floor(F.col(seq) / F.lit(bucket_width)))
    last_in_bucket = b.groupBy(*keys, "_bucket").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq))).alias(f"_last_{f}") for f in fields]
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(
        *keys, "_bucket", *[F.last(f"_last_{f}", ignorenulls=True).over(before).alias(f"_in_{f}") for f in fields]
    )
    upto = Window.partitionBy(*keys, "_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(carried, keys + ["_bucket"], "left")
    return joined.select(
        *[c for c in events.columns if c not in fields],
        *[F.coalesce(F.last(f, ignorenulls=True).over(upto), F.col(f"_in_{f}")).alias(f) for f in fields],
    )
