"""Queries that have a reference SQL implementation, keyed by the name of their `.sql` file."""

from __future__ import annotations

from playtally.jobs import previews
from playtally.models import cleaning, suspicion
from playtally.plans.daily import series
from playtally.plans.daily.metrics import METRICS
from playtally.plans.dashboards import anomalies, breakdowns, wide
from playtally.plans.players import accounts, activity, closures, cohorts, devices
from playtally.plans.quality import exclusions, log_health, reconciliation, revisions
from playtally.plans.revenue import bridge, monetization, payers
from playtally.plans.sessions import concurrency, lengths
from playtally.streaming import replay


def _index_by_name(*functions):
    return {function.__name__: function for function in functions}


READ_ONLY_QUERIES = {
    "daily_report": previews.preview_daily_report,
    "backfill_report": previews.preview_backfill_report,
    "rejected_batches": previews.preview_rejected_batches,
} | _index_by_name(
    *[getattr(series, metric.name) for metric in METRICS],
    log_health.log_inventory,
    log_health.log_quality_report,
    log_health.log_lateness,
    reconciliation.snapshot_reconciliation,
    reconciliation.repeated_orders,
    reconciliation.audit_stored_stats,
    revisions.report_revisions,
    exclusions.exclusion_impact,
    wide.stats_wide,
    breakdowns.report_by_location_store,
    breakdowns.period_report,
    breakdowns.hourly_load_profile,
    anomalies.metric_anomalies,
    monetization.daily_monetization,
    monetization.cohort_revenue,
    bridge.revenue_bridge,
    payers.top_payers,
    payers.revenue_concentration,
    activity.rolling_active_users,
    activity.active_user_flow,
    activity.login_streaks,
    cohorts.signup_retention,
    cohorts.retention_by_location_store,
    cohorts.signup_funnel,
    cohorts.player_survival,
    accounts.account_summary,
    closures.net_user_base,
    closures.withdrawal_periods,
    devices.signup_device_reuse,
    devices.account_device_clusters,
    lengths.paired_sessions,
    lengths.play_time_by_calendar_day,
    lengths.session_length_percentiles,
    concurrency.ccu_from_sessions,
    concurrency.time_weighted_ccu,
    concurrency.ccu_sampling_gaps,
    suspicion.suspicious_accounts,
    cleaning.cleaned_report,
)

WRITE_QUERIES = {
    "read_stats": previews.preview_read_stats,
    "refresh_daily_stats": previews.preview_refresh,
    "backfill_daily_stats": previews.preview_backfill,
    "catch_up_missed_days": previews.preview_catch_up,
    "refresh_late_rows": previews.preview_late_rows,
    "upsert_stats": previews.preview_upsert,
    "repair_stored_stats": previews.preview_repair,
    "land_logs_by_day": previews.preview_landing,
    "erase_closed_accounts": previews.preview_erasure,
    "archive_old_logs": previews.preview_archiving,
}

STREAMING_QUERIES = _index_by_name(
    replay.stream_daily_stats,
    replay.stream_account_days,
    replay.stream_login_visits,
    replay.stream_hourly_revenue,
    replay.stream_early_purchases,
    replay.stream_ccu_windows,
    replay.stream_withdrawal_state,
)
