"""Streaks of consecutive failed API calls per repository and endpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from libgauge.operators.ordered import Ordering, collapse_consecutive_runs
from libgauge.operators.skew import skew_join_lookup, look_up
from libgauge.plans.collection import ATTEMPT_ORDER, CALL_KEY
from libgauge.session import materialize

FAILURE_ALERT_THRESHOLD = 2


def streaks(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts and return each streak of consecutive failures, with its recovery time if it has ended."""
    outcomes = attempts.distinct().withColumn(
        "failed", ~col("status_code").eqNullSafe(200)
    )
    ordering = Ordering(CALL_KEY, ATTEMPT_ORDER, sized_by=attempts)
    return (
        collapse_consecutive_runs(
            outcomes, ordering, "failed", describe=["status_code"]
        )
        .filter("first.failed")
        .select(
            *CALL_KEY,
            col("first.request_id").alias("first_request_id"),
            col("first.collected_at").alias("started_at"),
            col("last.collected_at").alias("last_failed_at"),
            col("last.status_code").alias("last_status"),
            col("length").alias("failures"),
            col("next.collected_at").alias("recovered_at"),
        )
    )


def update_failure_streaks(
    stored_streaks: DataFrame,
    logged_attempts: DataFrame,
    new_attempts: DataFrame,
    since: Column,
) -> DataFrame:
    """Incrementally update the stored streaks with new attempts, none of which may be earlier than `since`.

    Streaks that ended before `since` are unchanged. `logged_attempts` must contain the previously logged attempts
    from `since` onward, plus the failures of any streaks still open at that time.
    """
    affected_keys = new_attempts.select(*CALL_KEY).distinct()
    open_streaks = stored_streaks.filter(
        ~coalesce(col("recovered_at") < since, lit(False))
    )
    affected_streaks = skew_join_lookup(
        open_streaks, affected_keys, CALL_KEY, "left_semi"
    )
    streak_starts = affected_streaks.groupBy(*CALL_KEY).agg(
        F.min(struct("started_at", "first_request_id")).alias("begin")
    )
    attempts_to_replay = look_up(
        logged_attempts,
        skew_join_lookup(affected_keys, streak_starts, CALL_KEY, "left"),
        CALL_KEY,
    ).filter((col("collected_at") >= since) | (struct(*ATTEMPT_ORDER) >= col("begin")))
    return (
        stored_streaks.filter(col("recovered_at") < since)
        .unionByName(
            skew_join_lookup(open_streaks, affected_keys, CALL_KEY, "left_anti")
        )
        .unionByName(
            streaks(
                materialize(attempts_to_replay.drop("begin").unionByName(new_attempts))
            )
        )
    )


def alerts(all_streaks: DataFrame) -> DataFrame:
    """Return the streaks that reach the alert threshold. A single failure is usually transient."""
    return all_streaks.filter(col("failures") >= FAILURE_ALERT_THRESHOLD)
