"""Jobs over the shop's and the gateway's payment ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import history_join as _history_join
from eddy.operators.joins import interval_join as _interval_join
from eddy.operators.joins import window_join as _window_join
from eddy.operators.reconcile import reconcile
from eddy.sources.tables import read_table


def app(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_payments")


def gateway(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gateway_payments")


def ledger_entries(app_rows: DataFrame, gateway_rows: DataFrame) -> DataFrame:
    """Both ledgers as one feed of ``ledger, entry_id, order_id, amount_cents, ts`` (works on streams too)."""
    a = app_rows.select(F.lit("app").alias("ledger"), F.col("payment_id").cast("string").alias("entry_id"),
                        "order_id", "amount_cents", "ts")
    g = gateway_rows.select(F.lit("gateway").alias("ledger"), F.col("txn_id").alias("entry_id"),
                            "order_id", "amount_cents", "ts")
    return a.unionByName(g)


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of both ledgers in one feed."""
    return ledger_entries(app(spark, folder), gateway(spark, folder))


UNION_STREAMS_SQL = """
SELECT 'app' AS ledger, CAST(payment_id AS VARCHAR) AS entry_id, order_id, amount_cents, ts FROM app_payments
UNION ALL
SELECT 'gateway', txn_id, order_id, amount_cents, ts FROM gateway_payments
"""


def _pair_inputs(spark, folder):
    a = app(spark, folder).select("order_id", "payment_id", F.col("ts").alias("app_ts"))
    g = gateway(spark, folder).select("order_id", "txn_id", F.col("ts").alias("gateway_ts"))
    return a, g


def history_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop/gateway pair of the same order, whatever their times."""
    a, g = _pair_inputs(spark, folder)
    return _history_join(a, g, "order_id").select("order_id", "payment_id", "txn_id", "app_ts", "gateway_ts")


HISTORY_JOIN_SQL = """
SELECT a.order_id, a.payment_id, g.txn_id, a.ts AS app_ts, g.ts AS gateway_ts
FROM app_payments a JOIN gateway_payments g USING (order_id)
"""


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Shop/gateway pairs of the same order with gateway time within 5 s either side."""
    a, g = _pair_inputs(spark, folder)
    return _interval_join(a, g, "order_id", "app_ts", "gateway_ts", "-5 seconds", "5 seconds").select(
        "order_id", "payment_id", "txn_id", "app_ts", "gateway_ts"
    )


INTERVAL_JOIN_SQL = """
SELECT a.order_id, a.payment_id, g.txn_id, a.ts AS app_ts, g.ts AS gateway_ts
FROM app_payments a JOIN gateway_payments g ON a.order_id = g.order_id
 AND epoch_us(g.ts) BETWEEN epoch_us(a.ts) - 5000000 AND epoch_us(a.ts) + 5000000
"""


def window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Shop/gateway pairs of the same order in the same 5-second tumbling window."""
    a, g = _pair_inputs(spark, folder)
    return _window_join(a, g, "order_id", "app_ts", "gateway_ts", "5 seconds").select(
        "order_id", "window_start", "payment_id", "txn_id", "app_ts", "gateway_ts"
    )


WINDOW_JOIN_SQL = """
SELECT a.order_id, make_timestamp((epoch_us(a.ts) // 5000000) * 5000000) AS window_start,
       a.payment_id, g.txn_id, a.ts AS app_ts, g.ts AS gateway_ts
FROM app_payments a JOIN gateway_payments g ON a.order_id = g.order_id
 AND epoch_us(a.ts) // 5000000 = epoch_us(g.ts) // 5000000
"""


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one matching of the two ledgers per order within 5 s; every entry reported once."""
    out = reconcile(app(spark, folder), gateway(spark, folder), "order_id", "payment_id", "txn_id", "ts",
                    "5 seconds", ("app", "gateway"))
    return out.select("order_id", "payment_id", "txn_id", "status")
