"""Where jobs write their tables, and how they cut lineage.

Jobs write to a shared folder the cluster can reach from every executor. The
root is ``tillsight.output.dir`` when the session sets it, otherwise a
``tillsight`` folder inside the session's ``spark.checkpoint.dir``. Writing a
table and reading it back is also how a long job cuts its lineage: a lost
executor then costs a re-read of the written files, not a recompute of
everything upstream.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillsight.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; raises when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder to write to: set spark.checkpoint.dir (or tillsight.output.dir) on the session."
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured folder."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "tillsight")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def input_key(tables_dir: str) -> str:
    """A folder name for the outputs of jobs over ``tables_dir``.

    Jobs over different inputs on one session then never share a table.
    """
    path = tables_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", tables_dir) else os.path.abspath(tables_dir)
    path = path.rstrip("/") or "/"
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{os.path.basename(path.rstrip(os.sep)) or 'tables'}-{digest}"


def job_output(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job over ``tables_dir`` keeps table ``parts``."""
    return output_path(spark, input_key(tables_dir), *parts)


def run_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder that no other run writes to."""
    return write_table(df, output_path(df.sparkSession, "runs", f"{name}-{uuid.uuid4().hex}"), mode="error")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``overwrite`` replaces the whole table, so a rerun never adds to it. A
    partitioned write is first rebalanced on its partition columns: adaptive
    execution then sizes the output files (splitting a big partition value
    over several tasks) instead of every scan task writing one small file per
    partition value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
