"""Session settings and shared-storage locations.

The library never creates or stops a session inside an operator; jobs take the
caller's session.  ``build_session`` is a convenience for scripts and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and partition counts from
# real shuffle sizes and splits skewed join partitions (one store holds about a
# tenth of all sales); the session time zone is UTC because loaded_at is an
# instant and reports speak of UTC calendar dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per transaction for first-arrival dedupe)
    # lives in RocksDB on local disk and is checkpointed as a changelog, so
    # it is not bounded by executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streams whose state has a row per transaction use these in any session.
DISK_STATE_CONF = {name: value for name, value in RECOMMENDED_CONF.items() if ".stateStore." in name} | {
    # One limit for all state of an executor; by default each partition has its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started meanwhile keep their state on local disk.

    Spark's default keeps all state in executor memory.  A stream that goes on from
    a checkpoint stays with the kind of state that it was begun with.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE_CONF}
    for name, value in DISK_STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` applied.

    ``master`` is left to spark-submit when None.  On a cluster, pass
    ``spark.checkpoint.dir`` (a shared folder) in ``extra_conf`` or through
    spark-submit; ``shared_dir`` reads it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none (a local test run), a fresh folder under the
    system temporary directory is created and set as the checkpoint folder, so
    that ``DataFrame.checkpoint`` and the job outputs below agree.  On a cluster
    that folder would be on one machine only, so there its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for job outputs, e.g. exports."""
    return "/".join([checkpoint_root(spark), "tillroll", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root that no earlier run used."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def is_local_path(path: str) -> bool:
    """True for plain filesystem paths (no scheme or ``file:``)."""
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so ``os`` functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_parent(path: str) -> None:
    """Create the parent folder of a local path; remote stores need none."""
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


def materialize(df):
    """Write ``df`` to the checkpoint folder now and return a DataFrame that
    reads it back: for a result used by several branches of one plan, so it
    is computed once and a lost executor does not recompute its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
