"""Session helpers: a local session for tests and timing, and the shared scratch folder.

Library code never picks a machine-local folder on a cluster: scratch tables and
streaming checkpoints live under the folder named by ``spark.checkpoint.dir``.
Only when that setting is absent on a local master does :func:`shared_root` make
a fresh folder of its own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickcast") -> SparkSession:
    """A local[cores] session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a URI or path for Spark's readers and writers.

    The scheme of ``spark.checkpoint.dir`` is kept, so the folder may lie in any
    store Spark can reach. Without that setting a local run gets a folder of its
    own; any other master is refused, since its executors would write to their
    own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickcast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, for one table or run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder of any store that Spark reaches; none if there is no such folder."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(place)] if store.exists(place) else []


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*`` in any store that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [f.getPath().toString() for f in found or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reaches, is a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isFile()


def written_copy(df, name: str):
    """Write ``df`` as Parquet to the shared folder and return the reread table.

    For results that several later steps read: they are computed once, and a
    lost executor costs a read of the written files, not a recomputation.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Write ``df`` to the session's shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise be recomputed several times (self-joins of
    a scan's summaries) or grow too long; a lost executor then recomputes only
    from the written copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
