"""Forward as-of join that avoids pairing each row with every event for its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cuadre.operators.joins import semi_join, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_running_total


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, out_col: str
) -> DataFrame:
    """Add `out_col`, the earliest `time_col` in `events` at or after the row's, matched on `key`.

    Rows with no such event are dropped. Most rows precede their key's first event or follow its
    last, so a min/max aggregate resolves them; only the rest need to be sorted with the events.
    """
    events = events.select(key, time_col)
    bounds = events.groupBy(key).agg(
        F.min(time_col).alias(out_col), F.max(time_col).alias("_last")
    )
    matched = stage(
        skew_join(df, bounds, key).filter(col(time_col) <= col("_last")).drop("_last")
    )
    pending = matched.filter(col(time_col) > col(out_col)).drop(out_col)
    if pending.isEmpty():
        return matched
    lookup = _with_next_event_by_window(
        pending, semi_join(events, pending, key), key, time_col, out_col
    )
    resolved = matched.filter(col(time_col) <= col(out_col))
    return resolved.unionByName(skew_join(pending, lookup, [key, time_col]))


def _with_next_event_by_window(
    df: DataFrame, events: DataFrame, key: str, time_col: str, out_col: str
) -> DataFrame:
    """Match using a running event count per key: a row that follows n events gets event n + 1."""
    is_event = col("_is_event")
    combined = events.withColumn("_is_event", lit(True)).unionByName(
        df.select(key, time_col, lit(False).alias("_is_event"))
    )
    timeline = with_running_total(
        combined.distinct(),
        [key],
        [time_col, is_event],
        is_event.cast("int"),
        "_event_no",
    )
    numbered_events = timeline.filter(is_event).select(
        key, "_event_no", col(time_col).alias(out_col)
    )
    probe_df = timeline.filter(~is_event).withColumn("_event_no", col("_event_no") + 1)
    return probe_df.join(numbered_events, [key, "_event_no"]).select(
        key, time_col, out_col
    )
