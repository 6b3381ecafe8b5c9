"""Helpers for creating Spark sessions with isolated configuration."""

from kerbflow.settings import BROADCAST_LIMIT_BYTES, MIN_HOT_ROWS

# Force small tables through the code paths intended for very large ones.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_BYTES.key: 0,
    MIN_HOT_ROWS.key: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# Disable adaptive query execution to preserve the planned partitioning.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def create_session(spark, conf: dict):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session
