"""Table sources and sinks.

Tables live as one Parquet dataset per name under a folder.  Readers always
pass an explicit schema, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.  Other formats supported by
the session (``json``, ``orc``, or a document-store connector when its jar is
installed) go through the same calls with ``fmt`` and ``options``.

Where a folder also holds a versioned table of the name (``callmeter.sources.versions``),
that one is read: it is what a job has made of the original table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callmeter.schemas import TABLE_SCHEMAS
from callmeter.sources import versions


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<tables_dir>/<name>.parquet`` when it exists, else ``<tables_dir>/<name>``."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(single):
        return single
    return os.path.join(tables_dir, name)


def table_folder(tables_dir: str, name: str) -> str:
    """Location of a versioned table."""
    return f"{tables_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole stored table with its declared schema."""
    if fmt == "parquet" and versions.current_parts(spark, table_folder(tables_dir, name)) is not None:
        return versions.read_version(spark, table_folder(tables_dir, name))
    reader = spark.read.format(fmt).options(**(options or {}))
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.load(table_path(tables_dir, name) if fmt == "parquet" else os.path.join(tables_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Replace (or append to) a stored table; overwrite keeps no history."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
