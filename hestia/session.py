"""Spark session settings and the shared work folder.

Jobs that write files (exports, prepared splits, model files, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a
written table survives the loss of any executor.  Only a local session (as
used by tests and benchmarks) may get a folder assigned here when the
setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should carry.  UTC because every
# timestamp in the data model is a UTC instant; AQE so that shuffle
# partition counts, join strategies and skewed partitions are re-planned at
# run time from real sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hestia") -> SparkSession:
    """A local session with the library's defaults, for tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist; a local session without it gets a
    fresh folder of its own (the local file system is the shared one there).
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="hestia-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame) -> DataFrame:
    """The rows, computed once and written to the shared checkpoint folder for every later use."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs), once per context.

    Installed deployments already have it on every executor; otherwise the
    package is zipped on the driver and handed to ``addPyFile``, which Spark's
    file server copies to each executor.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import io
    import zipfile
    from pathlib import Path

    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*.py")):
            zf.write(path, Path(root.name) / path.relative_to(root))
    target = Path(tempfile.mkdtemp(prefix="hestia-pyfiles-")) / f"{root.name}.zip"
    target.write_bytes(buf.getvalue())
    sc.addPyFile(str(target))
    _SHIPPED.add(key)
