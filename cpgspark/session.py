"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR = "cpgspark.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cpgspark") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and aggregations at run time from
    measured shuffle sizes: small join sides become broadcasts, skewed
    partitions are split and tiny partitions are coalesced.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``cpgspark.work.dir``, or else by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor sees them. The first setting may change while a session runs.
    Only a local session without either gets a fresh folder; on a cluster a
    machine's own folder would hide files from the rest.
    """
    path = spark.conf.get(WORK_DIR, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="cpgspark-")
        spark.conf.set(WORK_DIR, path)
    if not spark.sparkContext.getCheckpointDir():
        # reliable DataFrame checkpoints go to the same shared folder
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, version: str = "") -> str:
    """Stable output folder of ``job`` run over the tables at ``source``.

    Another ``version`` of the source gets a folder of its own.

    The same job over the same input always lands in the same folder, so a
    rerun replaces its own partitions (idempotent) instead of piling up copies.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/") + version).hex[:12]
    return f"{shared_dir(spark)}/cpgspark/{job}/{tag}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder under the shared dir (one per call)."""
    return f"{shared_dir(spark)}/cpgspark/{job}/run-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized as a reliable checkpoint in the shared folder.

    Used where several passes (model fitting, scoring, several writes) would
    otherwise each recompute the same lineage from the raw tables; the files
    outlive lost executors, unlike cached blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
