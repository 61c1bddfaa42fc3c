"""Every batch job against the same result written in SQL and run by DuckDB,
on the small scale and on the table copy with nulls, repeats and odd keys."""

import os

import pytest
from oracle import assert_same

from eddy.plans import alerts, analysis, behavior, clicks, counters, graphs, landing, orders, payments

CASES = [
    (behavior.hot_items_top_n, behavior.HOT_ITEMS_TOP_N_SQL, ["user_behavior"]),
    (behavior.filter_events, behavior.FILTER_EVENTS_SQL, ["user_behavior"]),
    (behavior.gapped_window_count, behavior.GAPPED_WINDOW_COUNT_SQL, ["user_behavior"]),
    (behavior.event_time_watermark, behavior.EVENT_TIME_WATERMARK_SQL, ["user_behavior"]),
    (behavior.late_row_split, behavior.LATE_ROW_SPLIT_SQL, ["user_behavior"]),
    (behavior.window_late_split, behavior.WINDOW_LATE_SPLIT_SQL, ["user_behavior"]),
    (behavior.allowed_lateness, behavior.ALLOWED_LATENESS_SQL, ["user_behavior"]),
    (behavior.rebalance_files, behavior.REBALANCE_FILES_SQL, ["user_behavior"]),
    (behavior.window_custom_aggregate, behavior.WINDOW_CUSTOM_AGGREGATE_SQL, ["user_behavior"]),
    (landing.tokenize, landing.TOKENIZE_SQL, ["landing_lines"]),
    (landing.ingest_behavior_csv, landing.INGEST_BEHAVIOR_CSV_SQL, ["landing_lines"]),
    (landing.ingest_keyed_lines, landing.INGEST_KEYED_LINES_SQL, ["landing_lines"]),
    (landing.window_fire_each_row, landing.WINDOW_FIRE_EACH_ROW_SQL, ["landing_lines"]),
    (landing.delayed_followups, landing.DELAYED_FOLLOWUPS_SQL, ["landing_lines"]),
    (landing.word_counts, landing.WORD_COUNTS_SQL, ["landing_lines"]),
    (clicks.project_usernames, clicks.PROJECT_USERNAMES_SQL, ["click_log"]),
    (clicks.conditional_fan_out, clicks.CONDITIONAL_FAN_OUT_SQL, ["click_log"]),
    (clicks.user_url_counts, clicks.USER_URL_COUNTS_SQL, ["click_log"]),
    (clicks.ingest_time_count, clicks.INGEST_TIME_COUNT_SQL, ["click_log"]),
    (clicks.window_fire_periodic, clicks.WINDOW_FIRE_PERIODIC_SQL, ["click_log"]),
    (clicks.session_count, clicks.SESSION_COUNT_SQL, ["click_log"]),
    (clicks.window_apply, clicks.WINDOW_APPLY_SQL, ["click_log"]),
    (clicks.watched_user_clicks, clicks.WATCHED_USER_CLICKS_SQL, ["click_log", "watch_requests"]),
    (clicks.sql_ddl_user_counts, clicks.SQL_DDL_USER_COUNTS_SQL, ["click_log"]),
    (counters.running_sum, counters.RUNNING_SUM_SQL, ["int_stream"]),
    (counters.running_stats, counters.RUNNING_STATS_SQL, ["int_stream"]),
    (counters.sorted_history, counters.SORTED_HISTORY_SQL, ["int_stream"]),
    (counters.partition_by_rule, counters.PARTITION_BY_RULE_SQL, ["int_stream"]),
    (counters.throttled_stats, counters.THROTTLED_STATS_SQL, ["int_stream"]),
    (payments.union_streams, payments.UNION_STREAMS_SQL, ["app_payments", "gateway_payments"]),
    (payments.history_join, payments.HISTORY_JOIN_SQL, ["app_payments", "gateway_payments"]),
    (payments.interval_join, payments.INTERVAL_JOIN_SQL, ["app_payments", "gateway_payments"]),
    (payments.window_join, payments.WINDOW_JOIN_SQL, ["app_payments", "gateway_payments"]),
    (orders.route_outputs, orders.ROUTE_OUTPUTS_SQL, ["order_events"]),
    (orders.order_payment_timeouts, orders.ORDER_PAYMENT_TIMEOUTS_SQL, ["order_events"]),
    (orders.order_deadline, orders.ORDER_DEADLINE_SQL, ["order_events"]),
    (orders.order_status_history, orders.ORDER_STATUS_HISTORY_SQL, ["order_events"]),
    (orders.keyed_fold, orders.KEYED_FOLD_SQL, ["order_events"]),
    (behavior.approx_hot_items, behavior.APPROX_HOT_ITEMS_SQL, ["user_behavior"]),
    (alerts.login_failure_alerts, alerts.LOGIN_FAILURE_ALERTS_SQL, ["logins"]),
    (alerts.state_machine_alerts, alerts.STATE_MACHINE_ALERTS_SQL, ["logins"]),
    (graphs.task_run_order, graphs.TASK_RUN_ORDER_SQL, ["task_edges"]),
    (graphs.dag_paths, graphs.DAG_PATHS_SQL, ["task_edges"]),
    (analysis.purchase_journeys, analysis.PURCHASE_JOURNEYS_SQL, ["user_behavior"]),
    (analysis.user_retention, analysis.USER_RETENTION_SQL, ["user_behavior"]),
    (analysis.disorder_profile, analysis.DISORDER_PROFILE_SQL, ["user_behavior"]),
    (analysis.peak_visitors, analysis.PEAK_VISITORS_SQL, ["click_log"]),
    (analysis.sensor_minutes, analysis.SENSOR_MINUTES_SQL, ["sensor_readings"]),
    (analysis.settlement_differences, analysis.SETTLEMENT_DIFFERENCES_SQL, ["app_payments", "gateway_payments"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql, tables):
    path = os.path.join(data_dir, folder)
    rows = assert_same(job(spark, path), sql, path, tables)
    assert rows >= 0
