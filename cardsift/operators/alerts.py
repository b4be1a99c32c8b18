"""Alerts that fire once a metric has exceeded its threshold for a minimum duration.

The input is one row per 30-second pane, so the per-rule window partitions grow with the time
range rather than with traffic volume.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators import monitoring


class AlertRule(NamedTuple):
    """A rule breached when `metric`, a SQL expression over summed counters, exceeds `limit`."""

    name: str
    severity: str
    metric: str
    limit: float
    window_s: int
    hold_s: int


# The service's alert rules.
RULES = (
    AlertRule(
        "high_latency", "warning", monitoring.QUANTILES["latency_p99"], 0.5, 300, 300
    ),
    AlertRule("high_error_rate", "critical", monitoring.ERROR_RATE, 0.01, 300, 300),
    AlertRule("fraud_rate_spike", "warning", monitoring.FLAGGED_SHARE, 0.2, 600, 600),
)
LONGEST_WINDOW_S = max(rule.window_s for rule in RULES)


def _lookup_rule_setting(setting: str) -> Column:
    entries = [
        F.lit(item) for rule in RULES for item in (rule.name, getattr(rule, setting))
    ]
    return F.create_map(*entries)[F.col("rule_name")]


def find_breaches(panes: DataFrame) -> DataFrame:
    """Return (rule_name, check_at, value) for every check at which a rule is breached."""
    all_metrics = None
    for window_s in sorted({rule.window_s for rule in RULES}):
        checks = sql.array(
            f"struct('{rule.name}', {rule.metric}, {sql.double(rule.limit)})"
            for rule in RULES
            if rule.window_s == window_s
        )
        window_metrics = monitoring.sum_trailing_window(panes, window_s).selectExpr(
            "check_at", f"inline({checks}) as (rule_name, value, limit)"
        )
        all_metrics = (
            window_metrics if all_metrics is None else all_metrics.union(window_metrics)
        )
    return all_metrics.filter("value > limit").select("rule_name", "check_at", "value")


def compute_alert_states(
    breaches: DataFrame, prior_states: DataFrame | None = None
) -> DataFrame:
    """Return each breach with its episode's start time and its state, 'pending' or 'firing'.

    An episode is a sequence of consecutive breaches. `prior_states` lets these breaches continue
    earlier episodes; its rows are not returned.
    """
    df = breaches.withColumn("held_since", F.lit(None).cast("timestamp"))
    if prior_states is not None:
        df = df.union(prior_states.select(*breaches.columns, "active_since"))
    rule_window = Window.partitionBy("rule_name").orderBy("check_at")
    check_s = F.unix_seconds("check_at")
    is_consecutive = (check_s - F.lag(check_s).over(rule_window)).eqNullSafe(
        monitoring.CHECK_INTERVAL_SECONDS
    )
    active_s = check_s - F.unix_seconds("active_since")
    return (
        df.withColumn(
            "start",
            F.coalesce("held_since", F.when(~is_consecutive, F.col("check_at"))),
        )
        .withColumn("active_since", F.max("start").over(rule_window))
        .filter("held_since is null")
        .select(
            "rule_name",
            "check_at",
            _lookup_rule_setting("severity").alias("severity"),
            "value",
            "active_since",
            F.when(active_s >= _lookup_rule_setting("hold_s"), "firing")
            .otherwise("pending")
            .alias("state"),
        )
    )


def aggregate_alert_episodes(states: DataFrame) -> DataFrame:
    """Return one row per episode of consecutive breaches, with its peak and firing time, if any."""
    return states.groupBy(
        "rule_name", F.col("active_since").alias("first_check"), "severity"
    ).agg(
        F.max("check_at").alias("last_check"),
        F.count("*").alias("n_checks"),
        F.max("value").alias("peak_value"),
        F.expr("min(if(state = 'firing', check_at, null)) as fired_at"),
    )
