"""Session settings and shared working folders.

Every job in this library interprets zone-less times as UTC and derives day
partitions from UTC instants, so the session time zone must be UTC before a
plan is built.  Jobs that write intermediate tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_TZ_KEY = "spark.sql.session.timeZone"


def use_utc(spark: SparkSession) -> None:
    """Make the session read and print instants in UTC."""
    if spark.conf.get(_TZ_KEY, None) != "UTC":
        spark.conf.set(_TZ_KEY, "UTC")


@contextmanager
def settings(spark: SparkSession, held: Mapping[str, str]) -> Iterator[None]:
    """Hold some session settings at the given values within a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in held}
    for key, value in held.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job working tables.

    Taken from ``spark.checkpoint.dir``.  A session on one machine that names none
    gets one next to its warehouse folder; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/velomart/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "velomart") -> SparkSession:
    """A session for running jobs on one machine: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    use_utc(spark)
    return spark
