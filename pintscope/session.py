"""Spark session defaults and the shared work folder used by sinks and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall clock, adaptive execution
# (runtime coalescing, skew-join splitting and broadcast conversion by measured size).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pintscope") -> SparkSession:
    """A session with the package defaults, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    current = jdir.get() if jdir.isDefined() else None
    root = current or conf_dir
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sink or streaming jobs")
        root = tempfile.mkdtemp(prefix="pintscope-")
    if current is None:
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = jdir.get() if jdir.isDefined() else root
    return current


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of one job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"
    return path


def materialize(df):
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    Used at stage boundaries whose output several later steps read, so that the
    upstream joins run once and later plans stay small. A lost executor costs a
    re-read of the checkpoint, not a recomputation of the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df, most_rows: int = 100_000):
    """``df`` staged and counted, to be broadcast by the next join if it has at most ``most_rows`` rows.

    For lookups on keys that very many rows share: a broadcast leaves those rows where they are. A larger
    side is returned as it is, and adaptive execution splits the skewed partitions of the join.
    """
    from pyspark.sql import functions as F

    staged = materialize(df)
    return F.broadcast(staged) if staged.count() <= most_rows else staged


#: Session setting: how many bytes of rows a Python worker gets at a time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows with large values to Python in batches of about ``size``, unless the session says otherwise.

    Spark counts rows only by default. Ten thousand stored pages are a batch then, however long they are.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Arrow-batched Python stages (page parsing, tail probabilities) run package
    code on executors; the package is zipped on the driver and distributed with
    ``addPyFile`` the way ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pintscope-pkg-")
    archive = os.path.join(out_dir, "pintscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
