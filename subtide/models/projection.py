"""Project the subscriber base with a Markov chain over monthly engagement levels and churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from subtide.functions.arithmetic import safe_ratio
from subtide.functions.dates import month_index, inclusive_range
from subtide.operators.series import last_month_before
from subtide.operators.silver import filter_started_before

# States are encoded as indices into this tuple. The first three equal the month's maximum engagement score.
STATES = ("ignored", "opened", "clicked", "unmailed", "churned")
_UNMAILED = STATES.index("unmailed")
_CHURNED = STATES.index("churned")


def count_state_transitions(
    subscribers: DataFrame, emails: DataFrame, as_of: date
) -> DataFrame:
    """Count monthly transitions from ``state`` to ``next_state`` per segment, as ``months``.

    ``next_state`` is null for the last month before ``as_of``, so those rows count the current subscribers.
    """
    month = col("month")
    last_month = month_index(lit(last_month_before(as_of)))
    max_scores = emails.groupBy(
        "subscriber_id", month_index("sent_date").alias("month")
    ).agg(F.max("engagement_score").alias("score"))
    state = when(month == col("churn_month"), _CHURNED).otherwise(
        coalesce("score", lit(_UNMAILED))
    )
    subscribed_months = inclusive_range(
        month_index("conversion_date"), least("churn_month", last_month)
    )
    return (
        filter_started_before(subscribers, as_of)
        .withColumn("churn_month", month_index("churn_date"))
        .select(
            "subscriber_id",
            "segment",
            "churn_month",
            explode(subscribed_months).alias("month"),
        )
        .join(max_scores, ["subscriber_id", "month"], "left")
        .withColumn("state", state)
        .withColumn(
            "next_state",
            lead("state").over(Window.partitionBy("subscriber_id").orderBy(month)),
        )
        .groupBy("segment", "state", "next_state")
        .agg(F.count("*").alias("months"))
    )


def project_states(
    subscribers: DataFrame, emails: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Project expected subscriber counts per segment and state, from 0 to ``months`` months ahead.

    Transition probabilities are estimated from each segment's history. A state with no observed outgoing
    transitions is treated as absorbing.
    """
    is_transition = col("next_state").isNotNull()
    outgoing_total = F.sum(when(is_transition, col("months"))).over(
        Window.partitionBy("segment", "state")
    )
    # The arrays stay small: each segment has at most 25 transitions and five current state counts.
    chains = (
        count_state_transitions(subscribers, emails, as_of)
        .withColumn("chance", safe_ratio("months", outgoing_total))
        .groupBy("segment")
        .agg(
            sort_array(
                collect_list(
                    when(is_transition, struct("state", "next_state", "chance"))
                )
            ).alias("moves"),
            array(*[_current_state_count(state) for state in range(len(STATES))]).alias(
                "present"
            ),
        )
    )
    monthly_counts = aggregate(
        array_repeat(lit(0), months),
        array("present"),
        lambda acc, _: array_append(
            acc, _apply_transitions(element_at(acc, -1), col("moves"))
        ),
    )
    state_counts = explode(map_from_arrays(lit(list(STATES)), "counts"))
    return chains.select(
        "segment", posexplode(monthly_counts).alias("months_ahead", "counts")
    ).select(
        "segment", "months_ahead", state_counts.alias("state", "expected_subscribers")
    )


def _current_state_count(state: int) -> Column:
    is_current = (
        col("next_state").isNull() & (col("state") == state) & lit(state != _CHURNED)
    )
    return F.sum(when(is_current, col("months")).otherwise(0)).cast("double")


def _apply_transitions(counts: Column, transitions: Column) -> Column:
    """Return the counts per state after one step of the Markov chain."""

    def next_count(count: Column, state: Column) -> Column:
        absorbed_count = when(
            array_contains(transitions["state"], state), 0.0
        ).otherwise(count)
        incoming = F.filter(transitions, lambda t: t["next_state"] == state)
        return aggregate(
            incoming,
            absorbed_count,
            lambda acc, t: acc + counts[t["state"]] * t["chance"],
        )

    return transform(counts, next_count)
