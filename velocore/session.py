"""Session setup for running the jobs, and shipping this package to executors.

Jobs that run Python on executors (the stateful stream operators and the
grouped pandas steps) need ``velocore`` importable there.  On a cluster that is
normally done with ``spark-submit --py-files``; ``ship_package`` does the same
from a running session.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import velocore

_SHIPPED: set = set()


def build_session(app_name: str = "velocore", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC times and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the session's Python path, once per session.

    Spark's driver keeps the zip in its own temporary folder and hands it to
    every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(velocore.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="velocore-"), "velocore.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
