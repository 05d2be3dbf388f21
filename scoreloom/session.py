"""Spark session factory with defaults tuned for scoreloom jobs."""

from __future__ import annotations

import socket
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site costs about a dozen Py4J calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Model fitting runs hundreds of short jobs, and Unix domain sockets have lower latency than loopback TCP.
LOCAL_CONFIG = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on this config, so jobs can use any session."""
    local_config = LOCAL_CONFIG if (master or "").startswith("local[") else {}
    builder = SparkSession.builder.appName("scoreloom").config(
        map={**DEFAULT_CONFIG, **local_config, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
