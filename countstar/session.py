"""Session settings and the shared working folder.

Jobs that write (ingest, snapshots, reports, stream checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors,
so a lost executor never takes written state with it. Only a local-mode session without the
setting gets a private temporary folder, as tests and laptops need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every countstar session wants: adaptive execution re-plans joins and coalesces
#: small shuffles at run time, and skew-join splitting handles hot keys such as the county. The
#: state store on disk lets a stream remember more captures than fit in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "countstar") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written state, from ``spark.checkpoint.dir``.

    Without the setting, the folder given to ``SparkContext.setCheckpointDir`` is used. When
    neither exists, a local session gets a private temporary folder, registered the same way so
    later calls agree; a cluster session is refused, since a machine-local folder would vanish
    with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countstar-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of a job, under the shared checkpoint folder.

    The writers that use it create it, so it is made in the store that holds the data.
    """
    return f"{checkpoint_root(spark)}/countstar/{job}-{uuid.uuid4().hex[:12]}"


#: The setting that bounds the rows that go to a Python worker at a time, and the bytes that long texts need.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let long texts go to Python in batches of a few megabytes, for the rest of the session.

    The executor and its Python worker each hold whole batches, which Spark lets grow to 64 MB.
    Results don't depend on it. A limit that the session was given is kept.
    """
    if not spark.conf.get(BATCH_SETTING, None):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan only once (an RDD
    checkpoint of an unpersisted plan evaluates it a second time to write it), and the written
    table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/countstar/stage-{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
