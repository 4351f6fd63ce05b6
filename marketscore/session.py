"""Table access and session settings shared by the jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of the folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor must reach.

    Raises ``ValueError`` when it is unset, except in a session whose executors
    all run in this process: that one gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage where several later branches would each recompute an
    expensive shuffle; the Parquet copy still lets each branch read only its
    columns. Each call writes a new folder.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_ids(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the dropped ones, with their columns.

    The dropped ids are staged, so that Spark knows their size before it plans the
    join: while they are few, no text is shuffled or sorted for it.
    """
    dropped = stage_table(documents.sparkSession, dropped, "dropped_ids")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def table_files(spark: SparkSession, path: str) -> list[str]:
    """The data files under ``path``, also while the session has the table at ``path`` cached.

    A cached Parquet table names no input files, so the files are listed as plain ones.
    """
    return list(spark.read.format("binaryFile").load(path).inputFiles())


def stream_reader(spark: SparkSession, path: str, schema, files_per_batch: int | None = None):
    """A file stream over ``path``: a folder of files, or one file read from its folder.

    All files not yet seen make one micro-batch, or up to ``files_per_batch`` when given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = table_files(spark, path)
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
