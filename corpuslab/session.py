"""Session helpers: building a session and finding shared working folders.

Jobs that materialise intermediate results (dense ids, LDA inputs, stream
state) write them under the session's checkpoint folder, which on a cluster is
a shared file system path named by ``spark.checkpoint.dir``. A machine-local
folder is only ever used when the session runs in local mode and names none.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.corpuslab.outputDir"


def build_session(
    app_name: str = "corpuslab",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpointed intermediates (dense ids, LDA inputs) are removed once
        # nothing references them, so long sessions do not fill the shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (de-duplication keys, running aggregates) in RocksDB,
        # so state larger than memory spills to disk instead of failing.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if necessary.

    Order of preference: the folder already given to the SparkContext, then the
    ``spark.checkpoint.dir`` setting. A session in local mode with neither gets a
    fresh temporary folder; a cluster session with neither is an error, because
    executors could not share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
            )
        configured = tempfile.mkdtemp(prefix="corpuslab-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    """Folder under which registered jobs write their tables and models."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/corpuslab-output"


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A folder that no earlier run used, for one run of one job; names sort by time."""
    return f"{output_root(spark)}/{job_name}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of completely written tables that match a glob pattern, in ascending order."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(f.getPath().getParent().toString() for f in files or [])


def latest_output(spark: SparkSession, job_name: str, table: str) -> str:
    """The newest complete ``table`` that any session stored for a job; it takes the place of all earlier ones."""
    runs = complete_tables(spark, f"{output_root(spark)}/{job_name}/run-*/{table}")
    if not runs:
        raise FileNotFoundError(f"no stored {table} of {job_name} under {output_root(spark)}")
    return runs[-1]


def stream_dir(spark: SparkSession, job_name: str, source: str) -> str:
    """Folder for a stream's progress and table.

    With ``spark.corpuslab.outputDir`` set it is the same for every session that
    reads ``source``, so a stopped stream goes on where it was; otherwise it is new.
    """
    if not spark.conf.get(OUTPUT_DIR_CONF, None):
        return new_run_dir(spark, job_name)
    return f"{output_root(spark)}/{job_name}/stream-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
