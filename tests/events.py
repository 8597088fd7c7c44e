"""Capture the Spark event log for a single action."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable
) -> list[dict]:
    """Write an event log to ``log_dir`` while the action runs, and return its events.

    Enabling event logging for the whole session would produce gigabytes over the test suite.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "action").open(encoding="utf-8") as log_file:
        return list(map(json.loads, log_file))
