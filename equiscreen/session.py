"""Session settings and the shared folder that jobs write to.

Jobs cut long lineages with reliable checkpoints.  They write their tables and
stream state to an explicit output folder, or else to a folder of fixed name in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a later
session continues where an earlier one stopped.  A session without that setting gets a
private folder only when it runs in local mode, where the local disk *is* the
shared disk; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.equiscreen.outputRoot"

# Application ids of the contexts this package has been shipped to.
_SHIPPED: set[str] = set()

# Settings the jobs are written for: adaptive execution re-plans shuffles and
# splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "equiscreen", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither is set and the session is local, a private folder is created
    and registered; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local_dir = tempfile.mkdtemp(prefix="equiscreen-ckpt-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs keep their tables when no folder is passed."""
    try:
        explicit = spark.conf.get(OUTPUT_ROOT_CONF)
    except Exception:
        explicit = None
    if explicit:
        return explicit
    # Spark keeps checkpoints in a new folder below the configured one for each
    # session; tables and stream state lie beside them, where the next session finds them.
    return os.path.join(os.path.dirname(checkpoint_root(spark).rstrip("/")), "equiscreen-tables")


def dataset_key(source_dir: str) -> str:
    """Short stable key of an input folder, so tables of different inputs never mix."""
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, source_dir: str, name: str, out_dir: str | None = None) -> str:
    """Location of a job's table: ``out_dir`` if given, else below the output root."""
    if out_dir:
        return out_dir
    return os.path.join(output_root(spark), dataset_key(source_dir), name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (streaming checkpoints, staging)."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Grouped model fits run functions of this package on the executors, which
    import them by module name.  Where the package is not installed on the
    executors, a zip of its sources is added to the context once -- the
    programmatic form of ``--py-files``; Spark distributes it to every worker.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="equiscreen-pyfiles-"), "equiscreen.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
