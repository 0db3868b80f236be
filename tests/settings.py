"""Spark session settings shared across tests."""

from sparestock.operators.skew import SLICE_ROWS_SETTING

# Force the execution plans used for large tables: shuffle joins and sliced running totals.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "12",
}
