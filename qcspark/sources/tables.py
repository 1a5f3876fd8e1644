"""Declared schemas of the QC input tables and their readers.

Tables are Parquet, one folder or file per table under a base directory.
Columns are matched by name, so extra columns in a delivery are ignored
and column order does not matter; a missing required column is reported by
the validation checks rather than failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSAY_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("test_date", T.TimestampNTZType()),
        T.StructField("replicate", T.DoubleType()),
        T.StructField("assay_result_pct", T.DoubleType()),
        T.StructField("spec_lower_pct", T.DoubleType()),
        T.StructField("spec_upper_pct", T.DoubleType()),
        T.StructField("analyst_id", T.StringType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("remark", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("dosage_form", T.StringType()),
        T.StructField("target_pct", T.DoubleType()),
        T.StructField("sigma_pct", T.DoubleType()),
        T.StructField("spec_lower_pct", T.DoubleType()),
        T.StructField("spec_upper_pct", T.DoubleType()),
        T.StructField("replicates", T.IntegerType()),
        T.StructField("introduced_on", T.TimestampNTZType()),
    ]
)

APPROVED_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("limit_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("limit_version", T.IntegerType()),
        T.StructField("center_pct", T.DoubleType()),
        T.StructField("control_lower_pct", T.DoubleType()),
        T.StructField("control_upper_pct", T.DoubleType()),
        T.StructField("approved_at", T.TimestampNTZType()),
        T.StructField("approved_by", T.StringType()),
    ]
)

RESULT_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("corrected_result_pct", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("corrected_by", T.StringType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
    ]
)

LAB_EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REVIEW_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("statuses", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "assay_results": ASSAY_RESULTS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "approved_limits": APPROVED_LIMITS_SCHEMA,
    "result_corrections": RESULT_CORRECTIONS_SCHEMA,
    "lab_export_lines": LAB_EXPORT_LINES_SCHEMA,
    "review_filters": REVIEW_FILTERS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, columns by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_as_delivered(spark: SparkSession, base_dir: str, name: str = "assay_results") -> DataFrame:
    """Read a table with the schema stored in its files, for the checks
    that must see the column names exactly as delivered."""
    return spark.read.parquet(table_path(base_dir, name))


def identity(spark: SparkSession, base_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or written again."""
    # The content column is not selected, so the files are listed but not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(base_dir, name)).select(
        "path", "length", "modificationTime"
    )
    rows = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{rows['n']}-{(rows['h'] or 0) & (1 << 64) - 1:016x}"


def assay_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "assay_results")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def approved_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "approved_limits")


def result_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "result_corrections")


def lab_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lab_export_lines")


def review_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_filters")
