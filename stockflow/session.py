"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any session-zone function, adaptive
# execution to size shuffles at run time and to split skewed join partitions.
# The web UI stays off unless a caller turns it on.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Applications that already have the package on their executors.
_SHIPPED: set[str] = set()

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sizing_conf(
    input_bytes: int,
    total_cores: int,
    scan_split_bytes: int = 512 * 1024**2,
    shuffle_partition_bytes: int = 256 * 1024**2,
) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on ``total_cores`` executor cores.

    Scans split files into ``scan_split_bytes`` pieces. Shuffles start with
    enough partitions for the whole input to pass at ``shuffle_partition_bytes``
    each (at least three per core), and adaptive execution merges them down
    to the advisory size when aggregation has shrunk the data, so a partition
    fits in executor memory whether a stage moves all rows or few.
    """
    initial = max(3 * total_cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * shuffle_partition_bytes),
    }


def build_session(app_name: str = "stockflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables.

    It is the one named by ``spark.checkpoint.dir`` (or set on the context). A
    local session without one gets a temporary folder; on a cluster, where
    executors could not share that, an unset folder is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
            root = tempfile.mkdtemp(prefix="stockflow-checkpoints-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, cutting its lineage.

    Used where one intermediate result feeds several branches of a plan, or
    where a value such as a row id must stay the same in all of them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per context, for code that runs in Python tasks.

    Python workers import task code by name, so they need the package even
    where it is not installed on the machines of the cluster.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="stockflow-package-")) / "stockflow_tasks.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/stockflow/{purpose}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
