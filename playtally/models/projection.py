"""Where today's players will be in the coming days, as a Markov chain over activity states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import total
from playtally.functions.ratios import safe_divide
from playtally.operators.calendar import DATE, date_window, date_bounds_subquery
from playtally.plans.events import ACCOUNT, get_account_snapshot, active_days
from playtally.sources.logs import Source, read_table
from playtally.sources.schemas import LOGIN_SNAPSHOT
from playtally.validation import require_positive

# Each state's range of days since the account was last active.
ACTIVITY_STATES = {
    "active": (0, 0),
    "recent": (1, 6),
    "lapsed": (7, 29),
    "dormant": (30, 2**30),
}


def active_user_projection(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """The expected accounts in each state, from the last snapshot date to `days` after it.

    From one day to the next an account either becomes active, stays in its state, or slips into the
    next one. The rates are those of the whole history, and no new accounts join. They are counted from
    the length of the idle spell after each active date, without a row per account and calendar date.
    """
    require_positive(days, "days")
    snapshot = read_table(spark, source, LOGIN_SNAPSHOT)
    last_snapshot = date_bounds_subquery(get_account_snapshot(snapshot))["last"]
    visits = active_days(snapshot).withColumn(
        "next_date", F.lead(DATE).over(date_window(ACCOUNT))
    )
    spells = visits.select(
        F.datediff(F.coalesce(F.date_sub("next_date", 1), last_snapshot), DATE).alias(
            "idle_days"
        ),
        F.col("next_date").isNotNull().alias("came_back"),
    )
    chain = spells.agg(
        *[
            _aggregate_state_stats(*idle_range).alias(state)
            for state, idle_range in ACTIVITY_STATES.items()
        ]
    )
    today = F.array(
        *[F.col(state)["accounts"].cast("double") for state in ACTIVITY_STATES]
    )
    expected = F.aggregate(
        F.array_repeat(F.lit(0), "days_ahead"),
        today,
        lambda accounts, _: _apply_daily_transitions(accounts),
    )
    return chain.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(days)))
    ).select(
        "days_ahead",
        F.explode(F.map_from_arrays(F.lit(list(ACTIVITY_STATES)), expected)).alias(
            "state", "expected_accounts"
        ),
    )


def _aggregate_state_stats(fewest_idle_days: int, most_idle_days: int) -> Column:
    """Aggregate of idle spells: a state's `accounts` today, and its daily `return_rate` and `slip_rate`."""
    idle_days = F.col("idle_days")
    came_back = F.col("came_back")
    ends_here = idle_days.between(fewest_idle_days, most_idle_days)
    accounts = F.count_if(ends_here & ~came_back)
    dates_in_state = total(
        F.greatest(
            F.least(idle_days, F.lit(most_idle_days)) - fewest_idle_days + 1, F.lit(0)
        )
    )
    dates_with_a_sequel = dates_in_state - accounts
    return F.struct(
        accounts.alias("accounts"),
        F.zeroifnull(
            safe_divide(F.count_if(ends_here & came_back), dates_with_a_sequel)
        ).alias("return_rate"),
        F.zeroifnull(
            safe_divide(F.count_if(idle_days > most_idle_days), dates_with_a_sequel)
        ).alias("slip_rate"),
    )


def _apply_daily_transitions(accounts: Column) -> Column:
    """Apply one day's rates to an array of accounts per state."""
    held = {state: accounts[index] for index, state in enumerate(ACTIVITY_STATES)}
    returning = [count * F.col(state)["return_rate"] for state, count in held.items()]
    slipping = [count * F.col(state)["slip_rate"] for state, count in held.items()]
    staying = [
        F.greatest(count - back - on, F.lit(0.0))
        for count, back, on in zip(held.values(), returning, slipping)
    ]
    arriving = [sum(returning), *slipping[:-1]]
    return F.array(*[stay + arrive for stay, arrive in zip(staying, arriving)])
