"""Forward as-of join: match each row to the first event at or after its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, struct

from matinee.functions.times import to_epoch_seconds
from matinee.operators.joins import attach


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    event: Sequence[str],
    within_seconds: int,
) -> DataFrame:
    """Join distinct rows to their next event with the same ``keys``, dropping unmatched rows.

    ``event`` lists the columns to add, in the sort order that determines the first event. The event
    timestamp comes first and must be between ``start`` and ``within_seconds`` later, inclusive.

    A range join would pair every row of a hot key with every event. Instead, both sides are
    deduplicated by key and timestamp, bucketed by time and scanned once in descending order.
    """
    time = col("time")
    event_struct = struct(*event)
    period = floor(to_epoch_seconds(time) / max(within_seconds, 1))
    start_times = (
        df.select(*keys, col(start).alias("time"))
        .distinct()
        .withColumn("period", period)
    )
    # An event can match a row in its own time bucket or the previous one.
    bucketed_events = (
        attach(events, df.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys, col(event[0]).alias("time"))
        .agg(F.min(event_struct).alias("event"))
        .withColumn("period", explode(array(period - 1, period)))
    )
    lookahead_window = Window.partitionBy(*keys, "period").orderBy(time.desc())
    deadline = time + expr(f"INTERVAL {within_seconds} SECONDS")
    matches = (
        start_times.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumn("answer", F.min("event").over(lookahead_window))
        .where(col("event").isNull() & (col("answer")[event[0]] <= deadline))
        .select(*keys, time.alias(start), "answer.*")
    )
    return attach(df, matches, [*keys, start]).select(*df.columns, *event)
