"""As-of (point-in-time) joins between events and state history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadmart.operators.joins import join_dimension
from leadmart.operators.timeline import Timeline, previous


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    key: str,
    position: str,
    state: str,
    tie_breaker: str,
) -> DataFrame:
    """Add to each event the latest `state` for its key at or before the event's `position`.

    Both DataFrames must have the `key` and `position` columns. Ties between states are resolved
    by the highest `tie_breaker`. The inputs are unioned and scanned once, which avoids joining an
    event to every state of its key. Events with no key, position or prior state get null.
    """
    join_keys = [key, position]
    event_keys = events.select(*join_keys, lit(True).alias("_is_event"))
    changes = states.select(
        *join_keys, state, tie_breaker, lit(False).alias("_is_event")
    )
    combined = changes.unionByName(event_keys, allowMissingColumns=True).dropna(
        subset=join_keys
    )
    event_states = (
        Timeline.of(combined, key, [position, "_is_event"], keep_highest=tie_breaker)
        .scan(_found=previous(state))
        .rows()
        .where(col("_is_event"))
        .select(*join_keys, col("_found").alias(state))
    )
    return join_dimension(events, event_states, join_keys)
