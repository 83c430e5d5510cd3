"""Total-order positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`with_position` instead range-partitions on the sort keys (which splits
even one hot key's rows over several partitions) and writes the sorted rows
once, numbered within their partition. Both the partitions' row counts and the
final numbers come from what was written, so they can't disagree. There is one
count per partition, so broadcasting them is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgrid.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add a 1-based, gap-free position in the total order ``order``.

    The order must be total (end with a unique key) for positions to be
    deterministic. Runs a job: the sorted rows go to shared storage.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("_mid", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    placed = rows.withColumn("_part", part).join(F.broadcast(counts.select("_part", earlier.alias("_earlier"))), "_part")
    local = F.col("_mid") - F.shiftleft("_part", _LOCAL_BITS)
    return placed.withColumn(out, F.col("_earlier") + local + 1).select(*df.columns, out)
