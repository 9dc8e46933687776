"""Writing results and reading tables as streams.

* :func:`output_root` -- a job's output folder under the shared checkpoint
  location (``spark.checkpoint.dir``), so executors on any node can reach it.
* :func:`write_snapshot` -- write a table as a new snapshot version, never over
  the path it was read from.
* :func:`write_subledger_snapshot` -- the four normalised subledger tables.
* :func:`table_stream` -- a table folder (or one table file beside others) as
  a file stream with the declared schema; no inference.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import checkpoint_root
from ledgerflow.sources.schemas import SCHEMAS
from ledgerflow.sources.tables import SUBLEDGER, normalise, table_path


#: Raised whenever jobs write something in another form, so that no stream resumes from files it can't read.
LAYOUT = "2"


def output_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """``<spark.checkpoint.dir>/<job>/<key>``: a stable folder per job and inputs.

    The key is a hash of the input paths, so rerunning a job on the same
    inputs finds its own checkpoints and outputs again (a stream resumes where
    it stopped), while a run on other inputs gets a folder of its own.
    """
    key = hashlib.sha1("\0".join([LAYOUT, *inputs]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{key}"


def write_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                   version: str | None = None) -> str:
    """Write ``df`` to ``<root>/<name>/v=<version>`` and return that path.

    Each call makes a new version folder (with a fresh id unless ``version`` is
    given), so a job that reads one version and writes the next never
    overwrites its input.  A version that exists already is an error.
    """
    version = version or uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{name}/v={version}"
    if partition_by:
        # Each partition's rows meet in a few tasks of even size first, so it gets a few files, not one from every task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_subledger_snapshot(spark: SparkSession, base: str, root: str,
                             version: str | None = None) -> dict[str, str]:
    """Load the four subledger tables, normalise their codes and write each as a snapshot."""
    from ledgerflow.sources.tables import read_table
    version = version or uuid.uuid4().hex
    return {name: write_snapshot(read_table(spark, base, name), root, name, version=version)
            for name in SUBLEDGER}


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's own Hadoop file system."""
    try:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(jpath))
    except Exception:
        return os.path.isfile(path)


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None, normalised: bool = True) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` with its declared schema.

    ``<base>/<name>.parquet`` may be a folder that files land in, or a single
    file; a single file is streamed from its folder through a file-name filter.
    Load-time normalisation (blank text to NULL, subledger code folding) is
    applied to every micro-batch, as in batch reads.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    return normalise(df, name) if normalised else df
