"""Published tables: versioned folders and an append-only run log.

Every publication writes its tables into a fresh folder named by its run
id, then appends one row to the run log.  Readers take the newest logged
run, so they see either the previous set of tables or the new one, never
a mix, and a run that stopped half-way is simply never logged; a rerun
writes a new folder.  Nothing is deleted: earlier versions stay readable
until an operator removes them.

The run log is itself a Spark table of small JSON files; appends are
committed by Spark's output committer, so a log row appears only once
its file is complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG = "_published_runs"

# Published results are sorted, and zstd stores their runs of similar keys in
# less room than Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd"}


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(out_dir: str, run_id: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{run_id}/{name}"


def write_table(df: DataFrame, out_dir: str, run_id: str, name: str,
                cluster_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = (),
                observe: tuple | None = None) -> str:
    """Write one table of a run as Parquet.  cluster_by range-partitions
    the rows so that each file covers a narrow key range, which lets
    readers skip files by their min/max statistics.

    observe: an Observation and aggregates that it takes of the rows while they
    are written.  They are taken in the writing tasks, of which Spark counts
    one for each partition, also after a lost executor."""
    path = run_path(out_dir, run_id, name)
    if cluster_by:
        df = df.repartitionByRange(*[F.asc_nulls_last(c) for c in cluster_by])
    if sort_by:
        df = df.sortWithinPartitions(*[F.asc_nulls_last(c) for c in sort_by])
    if observe:
        df = df.observe(*observe)
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    return path


def log_run(spark: SparkSession, out_dir: str, run_id: str, kind: str, tables: list[str]) -> None:
    """Append the completion marker of a run; written last."""
    row = [(run_id, kind, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), tables)]
    spark.createDataFrame(row, "run_id string, kind string, completed_at timestamp_ntz, tables array<string>") \
        .coalesce(1).write.mode("append").json(f"{out_dir.rstrip('/')}/{RUN_LOG}")


def completed_runs(spark: SparkSession, out_dir: str, kind: str | None = None) -> DataFrame:
    log = spark.read.schema(
        "run_id string, kind string, completed_at timestamp_ntz, tables array<string>"
    ).json(f"{out_dir.rstrip('/')}/{RUN_LOG}")
    return log if kind is None else log.where(F.col("kind") == kind)


def latest_run(spark: SparkSession, out_dir: str, kind: str | None = None) -> str | None:
    """Run id of the newest completed run, or None before the first."""
    try:
        row = completed_runs(spark, out_dir, kind).agg(F.max(F.struct("completed_at", "run_id")).alias("m")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None or row["m"] is None else row["m"]["run_id"]


def read_published(spark: SparkSession, out_dir: str, name: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, out_dir)
    if run_id is None:
        raise FileNotFoundError(f"no completed run under {out_dir}")
    return spark.read.parquet(run_path(out_dir, run_id, name))


# Reading and writing share these, so text, quotes, line breaks and
# microseconds come back as they were.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A quoted line break keeps a CSV file from being split, so one task reads all
# of it.  Large tables are written as several files of some 100 MB.
CSV_FILES = {"maxRecordsPerFile": 500_000}


def write_csv(df: DataFrame, path: str) -> str:
    """UTF-8, comma-separated, one header line; nulls as empty fields."""
    (
        df.write.mode("errorifexists")
        .options(**CSV_OPTIONS, **CSV_FILES)
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


# Stands for a quoted empty field while reading, so that an empty text
# value and a missing value stay apart.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back by header name: every field is read as text,
    found by its header, then cast to the schema's type.  Empty fields are
    nulls and quoted empty fields are empty strings."""
    text = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = F.when(c == "Infinity", F.lit(float("inf"))).when(c == "-Infinity", F.lit(float("-inf")))
            cols.append(F.coalesce(v, c.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)
