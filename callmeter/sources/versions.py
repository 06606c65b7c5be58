"""Stored tables that change in one step, for readers and after failures.

A versioned table is a folder.  Every write puts its files into a new subfolder,
and the file ``_current.json`` names the subfolders that make up the table.  It is
replaced once a write is complete: readers see the table before or after a write,
never in between, and a write that fails changes nothing.

A stream adds one part for each micro-batch.  A batch that runs again replaces its
own part, also after it was merged with others.  ``merge_parts`` joins many small
parts into one with few large files.  Only one job may write to a table at a time.
Subfolders that are no longer named stay, because readers may still use them; leave
their removal to the retention rules of the storage.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "_current.json"
BATCH = "_batch"
FILE_BYTES = 256 << 20
MERGE_AT = 16  # parts of one level that are merged into one of the next


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def current_parts(spark: SparkSession, path: str) -> list[dict] | None:
    """Parts of the table as last published, or None where no versioned table is."""
    files, pointer = hadoop_path(spark, f"{path}/{CURRENT}")
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, parts: list[dict]) -> None:
    """Make ``parts`` the content of the table from now on."""
    jvm = spark._jvm
    files, draft = hadoop_path(spark, f"{path}/_draft-{uuid.uuid4().hex}.json")
    out = files.create(draft)
    out.write(bytearray(json.dumps(parts).encode()))
    out.close()
    _, pointer = hadoop_path(spark, f"{path}/{CURRENT}")
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), files.makeQualified(pointer), options)


def _part(folder: str, first: int, last: int, level: int) -> dict:
    """A subfolder with the batches it holds; rows of those ``without`` have been replaced."""
    return {"folder": folder, "first": first, "last": last, "without": [], "level": level}


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the whole content of the table, which it may itself have been read from."""
    folder = f"data-{uuid.uuid4().hex}"
    df.withColumn(BATCH, F.lit(None).cast("long")).write.parquet(f"{path}/{folder}")
    publish(df.sparkSession, path, [_part(folder, -1, -1, 1)])


def add_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of a micro-batch in place of those of any earlier attempt of it."""
    spark, folder = df.sparkSession, f"batch-{batch_id}-{uuid.uuid4().hex}"
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(f"{path}/{folder}")
    parts = []
    for part in current_parts(spark, path) or []:
        if part["first"] <= batch_id <= part["last"]:
            if part["first"] == part["last"]:
                continue
            part = part | {"without": sorted({*part["without"], batch_id})}
        parts.append(part)
    parts.append(_part(folder, batch_id, batch_id, 0))
    publish(spark, path, parts)


def add_rows(df: DataFrame, path: str) -> None:
    """Append rows that belong to no micro-batch."""
    earlier = current_parts(df.sparkSession, path) or []
    add_batch(df, path, min([part["first"] for part in earlier] + [-1]) - 1)


def _read_parts(spark: SparkSession, path: str, parts: list[dict]) -> DataFrame:
    whole = [f"{path}/{part['folder']}" for part in parts if not part["without"]]
    reads = [spark.read.parquet(*whole)] if whole else []
    for part in parts:
        if part["without"]:
            reads.append(spark.read.parquet(f"{path}/{part['folder']}").where(
                F.col(BATCH).isNull() | ~F.col(BATCH).isin(part["without"])))
    out = reads[0]
    for read in reads[1:]:
        out = out.unionByName(read)
    return out


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The table as last published; what is published later does not change the DataFrame."""
    parts = current_parts(spark, path)
    if parts is None:
        raise FileNotFoundError(f"no versioned table in {path}")
    return _read_parts(spark, path, parts).drop(BATCH)


def merge_parts(spark: SparkSession, path: str, before: int, combine: Callable[[DataFrame], DataFrame] | None = None,
                merge_at: int = MERGE_AT) -> bool:
    """Merge ``merge_at`` or more small parts of batches below ``before``, and say whether there were any.

    Merged parts count as one part of the next level, which is merged in its turn,
    so a row is copied a few times only and few parts remain after any number of
    batches.  ``combine`` may reduce the merged rows, for example by adding up
    partial sums; their batches can then no longer run again, so ``before`` must
    not exceed the batch that is running.
    """
    parts = current_parts(spark, path) or []
    for level in sorted({part["level"] for part in parts}):
        small = [part for part in parts if part["level"] == level and part["last"] < before]
        if len(small) < merge_at:
            continue
        files = hadoop_path(spark, path)[0]
        size = sum(files.getContentSummary(hadoop_path(spark, f"{path}/{part['folder']}")[1]).getLength() for part in small)
        rows = _read_parts(spark, path, small)
        rows = combine(rows.drop(BATCH)).withColumn(BATCH, F.lit(None).cast("long")) if combine else rows
        folder = f"merged-{uuid.uuid4().hex}"
        rows.repartition(max(1, math.ceil(size / FILE_BYTES))).write.parquet(f"{path}/{folder}")
        merged = _part(folder, min(p["first"] for p in small), max(p["last"] for p in small), level + 1)
        publish(spark, path, [part for part in parts if part not in small] + [merged])
        return True
    return False
