"""Session settings and shared storage locations.

Jobs that write tables or streaming checkpoints put them under the shared
folder the cluster names in `spark.checkpoint.dir`, never on a machine-local
path, so a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and shuffle partition counts from runtime sizes and splits skewed
# partitions; timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "wordpulse", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for tables and stream checkpoints")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name` under the shared folder."""
    return f"{shared_dir(spark)}/wordpulse/{name}/{uuid.uuid4().hex}"
