"""Alerting jobs: login failure runs, the login state machine and sensor rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.machines import run_machine
from eddy.operators.patterns import adjacent_matches
from eddy.operators.timers import rising_alerts
from eddy.sources.tables import read_table


def login_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per run of three adjacent failed logins of a user (runs overlap)."""
    logins = read_table(spark, folder, "logins")
    fail = F.col("outcome") == F.lit("fail")
    m = adjacent_matches(logins, "user_id", [fail, fail, fail])
    return m.select("user_id", "first_seq", F.col("ts_1").alias("first_ts"), F.col("ts_2").alias("second_ts"),
                    F.col("ts_3").alias("third_ts"))


LOGIN_FAILURE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, outcome, ts FROM logins),
n AS (SELECT user_id, seq, ts, outcome = 'fail' AS f0, lead(outcome = 'fail', 1) OVER w AS f1,
             lead(outcome = 'fail', 2) OVER w AS f2, lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts FROM n WHERE f0 AND f1 AND f2
"""


#: Failed logins in a row; from ``S2`` on each further one raises an alert.
LOGIN_MACHINE = {
    ("INITIAL", "fail"): "S1",
    ("S1", "fail"): "S2",
    ("S2", "fail"): "S2",
    ("INITIAL", "success"): "INITIAL",
    ("S1", "success"): "INITIAL",
    ("S2", "success"): "INITIAL",
}


def failed_again(logins: DataFrame) -> DataFrame:
    """Failures that the login machine meets in ``S2``; outcomes it doesn't know are left out."""
    known = logins.where(F.col("outcome").isin("fail", "success"))
    run = run_machine(known, "user_id", "outcome", LOGIN_MACHINE, "INITIAL")
    return run.where((F.col("met") == "S2") & (F.col("outcome") == "fail")).select("user_id", "seq", "ts")


def state_machine_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on the third and every further consecutive failed login; a success resets."""
    return failed_again(read_table(spark, folder, "logins"))


STATE_MACHINE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, outcome, ts FROM logins WHERE outcome IN ('fail', 'success')),
r AS (SELECT *, sum(CASE WHEN outcome = 'fail' THEN 1 ELSE 0 END) OVER w AS fails FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, max(CASE WHEN outcome = 'success' THEN fails END) OVER w AS at_reset FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING))
SELECT user_id, seq, ts FROM s WHERE outcome = 'fail' AND fails - coalesce(at_reset, 0) >= 3
"""


def sensor_rise_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall for 1 second."""
    readings = read_table(spark, folder, "sensor_readings")
    return rising_alerts(readings, "sensor_id", "temperature", "1 second")
