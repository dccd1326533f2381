"""Session settings and shared scratch locations.

Every job in the library runs on a caller-provided ``SparkSession``. The
helpers here only read its configuration; ``build_session`` is a convenience
for users who start from nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job is written for: adaptive execution re-plans joins with the
# runtime size of each side (a broadcast only happens under the measured
# threshold), splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "isoframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and written intermediate tables all go
    below it, so that they survive the loss of an executor. A job never falls
    back to a machine-local folder: the setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used for intermediates that several later steps read: they are computed
    once, and a lost executor re-reads them instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str, **options):
    """``df`` written as a table below the checkpoint root and read from there.

    Unlike a checkpoint, the table is compressed and later steps read only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df, rows: int = 1 << 21):
    """``df``, already written, as the side of a join that is copied to every executor if it has few rows.

    Rows made by exploding texts or arrays are many more than Spark expects from the size of
    the files they come from, so it could copy the larger side instead.
    """
    return df.hint("broadcast" if df.count() <= rows else "merge")
