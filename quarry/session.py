"""Session defaults and the shared work folder.

Jobs that write intermediate tables or published zones put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors and survives the loss of any one of them.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on. Time zone pinned to UTC so that TIMESTAMP and
# TIMESTAMP_NTZ arithmetic never depends on the machine; adaptive execution on
# so that joins switch to broadcast only after the runtime size of a side is
# known, skewed join partitions get split, and small shuffle partitions merge.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (every ride id seen, one running total per driver) lives
    # in RocksDB off the JVM heap, with changelog checkpoints per micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Runtime SQL settings the jobs need on a session they did not build. (All
# timestamps the jobs touch are TIMESTAMP_NTZ, so the session time zone of a
# caller's session does not matter and is left alone.)
RUNTIME_SETTINGS: dict[str, str] = {
    # A repeated JSON object key keeps its last value, as JSON readers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A task, its Python worker and the stream between them each hold a batch; by rows alone, wide ones fill memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on and ship the library to executors."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    ship_library(spark)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile`` of a zip of it).

    Functions run by ``mapInPandas`` import this package on the executors. The
    zip is written once per application to the shared checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buffer.getvalue()
    from quarry.sources import storage

    target = f"{checkpoint_root(spark)}/quarry-lib/quarry-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    if not storage.exists(target):
        fs, path = storage.resolve(target)
        fs.create_dir(os.path.dirname(path), recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the SparkContext or from ``spark.checkpoint.dir``. It is never
    invented here: on a cluster a machine-local folder would be wrong, so a
    missing setting is an error the caller has to fix.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"
