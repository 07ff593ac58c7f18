"""The observation feed read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources import schemas


def stream_location(path: str) -> str:
    """A file stream source needs a folder or a glob.  A single landed file
    is turned into a glob that matches exactly that file."""
    if path.endswith(".parquet") and not any(c in path for c in "*?["):
        head, tail = os.path.split(path.rstrip("/"))
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def observation_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations landing under ``path`` (a folder, a glob or one file)."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(path))
