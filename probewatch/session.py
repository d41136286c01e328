"""Session set-up and the shared working folder.

Jobs that cut lineage, write intermediate tables or keep streaming checkpoints
need a folder that every executor can reach. On a cluster that is the folder the
cluster names in ``spark.checkpoint.dir``; this module reads it from the session
and only invents one (under the system temp folder) for a local session that has
none, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
SMALL_FILE_COST = 512 << 10

# Settings every probewatch job expects: UTC session time, adaptive execution
# (coalesces small shuffles, splits skewed join partitions) and Arrow transfer
# for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}

# On a shared cluster, size coalesced shuffle partitions by bytes rather than
# keeping one per core (many tiny tasks); on one machine parallelism wins.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def get_session(master: str | None = None, app_name: str = "probewatch",
                shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with probewatch's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not _is_local(spark):
        for key, value in CLUSTER_CONF.items():
            if key not in (conf or {}):
                spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint setting. A local session without one
    gets a fresh folder under the system temp folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share")
    root = tempfile.mkdtemp(prefix="probewatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(table: DataFrame, name: str) -> DataFrame:
    """``table``, computed once into the shared folder and read back.

    For tables that a job reads several times, such as parsed and aggregated
    raw text: later reads cost the size of the result, not of the text.
    """
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many folders in a few tasks per core, unless it has its own setting.

    By default Spark starts a task for each of up to 10,000 folders, which costs far more
    than the listing. A stream lists with its session's setting for as long as it runs.
    """
    if spark.conf.get(LISTING_TASKS_CONF, None) in (None, "10000"):
        spark.conf.set(LISTING_TASKS_CONF, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def pack_small_files(spark: SparkSession) -> None:
    """Let the session read up to about 250 small files per task, unless it has its own setting.

    Spark's default of 32 makes tasks so short that starting them costs more than their work.
    """
    if spark.conf.get(OPEN_COST_CONF) in ("4MB", "4194304", "4194304b"):
        spark.conf.set(OPEN_COST_CONF, str(SMALL_FILE_COST))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``probewatch`` importable in executors' Python workers (once per application).

    Python UDFs are pickled by reference to this package; a cluster normally
    installs it on every node, and this zips the package and adds it with
    ``addPyFile`` for sessions where that is not the case.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="probewatch-pkg-"), "probewatch.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
