"""Session set-up and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own: written tables, stream
checkpoints and models live under the cluster's ``spark.checkpoint.dir``
(or an explicit ``spark.crashgrid.output.dir``).  Only when neither is set, as
in a local session, the SQL warehouse folder is used instead.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.crashgrid.output.dir"

# Settings a batch or streaming job relies on.  AQE re-plans joins and
# aggregations at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "crashgrid",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables, models and stream checkpoints."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/crashgrid"
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return _strip_scheme(warehouse).rstrip("/") + "/crashgrid"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/rdd-checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def dataset_tag(source_dir: str) -> str:
    """Short stable tag naming one input folder, so outputs of datasets do not mix."""
    base = os.path.basename(os.path.normpath(source_dir)) or "data"
    whole = source_dir.rstrip("/") if re.match(r"\w[\w+.-]*:", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(whole.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Stable location of a written table derived from ``source_dir``."""
    return f"{output_root(spark)}/tables/{dataset_tag(source_dir)}/{name}"


def model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Stable location of a saved model trained on ``source_dir``."""
    return f"{output_root(spark)}/models/{dataset_tag(source_dir)}/{name}"


def run_path(spark: SparkSession, source_dir: str, job: str, run: str | None = None) -> str:
    """Folder for the sink and checkpoint of a streaming job.

    A named ``run`` always has the same folder, so that the job resumes where it
    stopped; without a name every call gets a fresh one.
    """
    return f"{output_root(spark)}/runs/{dataset_tag(source_dir)}/{job}-{run or uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of a reused intermediate by writing it once.

    The rows go to a new Parquet table under the session's checkpoint folder
    (shared storage on a cluster), so plans that use them several times, and
    task retries after a lost executor, read the stored columns back instead of
    recomputing the whole upstream plan.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(df):
    """``df`` as a side of a join that shuffles both sides and broadcasts neither.

    The planner takes a table to be as large as its files.  Columns of a few
    repeated words take tens of times less there than in memory, so a table of
    millions of rows would still be gathered on the driver and sent to every executor.
    """
    return df.hint("merge")


def concurrently(*builders):
    """Run independent plan builders (which may start Spark jobs) at the same time.

    Spark schedules jobs submitted from several threads side by side, so
    branches that share no input fill the cluster together instead of one
    after the other.  Returns the builders' results in order.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = [pool.submit(b) for b in builders]
        return [f.result() for f in futures]
