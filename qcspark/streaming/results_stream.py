"""Label results continuously as they load, against approved limits.

Delivered rows arrive as a file stream.  Two streaming queries share it:

* A streaming aggregation keyed by sample_id keeps, in Spark's state
  store, each sample's row count and the smallest and largest version of
  its required columns.  In update mode every micro-batch hands over only
  the samples it changed, with their full current state.  Because the
  state is an order-free aggregate, an exact repeat changes nothing and a
  sample that meets a differing row leaves the results whenever that row
  arrives; late rows count like any other.
* A stateless query writes the rows rejected on their own (missing key,
  invalid value, limits out of order, replicate out of range) with their
  reason to a file sink, which is exactly-once by its own commit log.

For the changed samples, foreachBatch writes one change row per sample,
either its current label against the approved limits or a tombstone when
it is no longer accepted, into a fresh folder, then appends (batch_id,
attempt) to the change log.  Only logged folders are read, and a batch
already logged is skipped when Spark replays it after a restart, so
nothing is lost or counted twice.  Writes per micro-batch are proportional
to the samples it changed.

The current tables are read by merging the change log: the latest change
per sample_id gives the labelled results, and batch statuses and status
counts are aggregated from them.  Every compact_every batches the merged
table is written as a snapshot so that reads start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from qcspark.config import BATCH_KEYS, DEFAULT_CONFIG, FLAG_COLUMNS, REQUIRED_COLUMNS, QCConfig
from qcspark.functions.values import status_of_counts
from qcspark.operators.classify import with_flags
from qcspark.operators.validation import row_rejection_reason, sample_versions_one_pass
from qcspark.sources import storage
from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA

CHANGE_LOG = "_changes"
# The state has a row for every sample ever delivered.  By default Spark holds
# it on the heap of the executors; RocksDB keeps it on their disks.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Each task sorts its share of a micro-batch in memory.  Files beyond this size are
# left to the next one, so that share does not grow with the backlog.
BATCH_BYTES = 64 * 2**20
CLASSIFIED_COLUMNS = (
    "sample_id", "product", "batch_id", "test_date", "assay_result_pct", "spec_lower_pct", "spec_upper_pct",
    "limit_version", "control_lower_pct", "control_upper_pct",
) + FLAG_COLUMNS


class ResultStream:
    """foreachBatch handler keeping the change log of a result stream, and
    reader of the current tables."""

    def __init__(self, usable_approved: DataFrame, state_dir: str, cfg: QCConfig = DEFAULT_CONFIG,
                 compact_every: int = 20):
        self.approved = usable_approved
        self.state_dir = state_dir.rstrip("/")
        self.cfg = cfg
        self.compact_every = compact_every

    # ----------------------------------------------------------- change log

    def _log(self, spark: SparkSession) -> list[tuple[int, str, str]]:
        try:
            rows = spark.read.schema("batch_id long, attempt string, kind string").json(
                f"{self.state_dir}/{CHANGE_LOG}"
            ).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r["batch_id"], r["attempt"], r["kind"]) for r in rows)

    def _append_log(self, spark: SparkSession, batch_id: int, attempt: str, kind: str) -> None:
        spark.createDataFrame([(batch_id, attempt, kind)], "batch_id long, attempt string, kind string").coalesce(
            1
        ).write.mode("append").json(f"{self.state_dir}/{CHANGE_LOG}")

    def _changes_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.state_dir}/changes/{batch_id}-{attempt}"

    def _snapshot_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.state_dir}/snapshots/{batch_id}-{attempt}"

    # --------------------------------------------------------------- fold

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        log = self._log(spark)
        if any(b == batch_id and kind == "changes" for b, _, kind in log):
            return
        attempt = storage.new_run_id()
        single = F.col("first_version").eqNullSafe(F.col("last_version"))
        rows = changed.select(
            "sample_id",
            "row_count",
            (~single).alias("conflict"),
            *[F.col("first_version")[c].alias(c) for c in REQUIRED_COLUMNS if c != "sample_id"],
        )
        # The changed samples are read once: a second use would run the
        # aggregation and load its state again.
        rows = rows.withColumn("accepted", ~F.col("conflict") & row_rejection_reason(self.cfg).isNull())
        lim = self.approved.select("product", "limit_version", "control_lower_pct", "control_upper_pct")
        labelled = with_flags(rows.join(lim, "product", "left"), "control_lower_pct", "control_upper_pct")
        out = labelled.select(
            "sample_id", *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in CLASSIFIED_COLUMNS[1:]],
            "row_count", "conflict", "accepted", F.lit(batch_id).cast("long").alias("batch_no"),
        )
        out.write.parquet(self._changes_path(batch_id, attempt))
        self._append_log(spark, batch_id, attempt, "changes")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(spark)

    # -------------------------------------------------------------- reads

    def _merged(self, spark: SparkSession) -> DataFrame:
        """Latest change per sample_id: the current sample table."""
        log = self._log(spark)
        snapshots = [(b, a) for b, a, k in log if k == "snapshot"]
        start = -1
        paths = []
        if snapshots:
            start, a = snapshots[-1]
            paths.append(self._snapshot_path(start, a))
        paths += [self._changes_path(b, a) for b, a, k in log if k == "changes" and b > start]
        if not paths:
            raise FileNotFoundError(f"no logged micro-batch under {self.state_dir}")
        changes = spark.read.parquet(*paths)
        other = [c for c in changes.columns if c not in ("sample_id", "batch_no")]
        # A sample changes once in a micro-batch, so combining rows before the shuffle
        # would only sort whole input splits in memory.
        latest = changes.repartition("sample_id").groupBy("sample_id").agg(F.max(F.struct("batch_no", *other)).alias("_l"))
        return latest.select("sample_id", *[F.col(f"_l.{c}").alias(c) for c in ["batch_no"] + other])

    def compact(self, spark: SparkSession) -> None:
        """Write the merged table as a snapshot, so reads start from it."""
        log = self._log(spark)
        last = max(b for b, _, k in log if k == "changes")
        attempt = storage.new_run_id()
        self._merged(spark).write.parquet(self._snapshot_path(last, attempt))
        self._append_log(spark, last, attempt, "snapshot")

    def classified(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark).where(F.col("accepted")).select(*CLASSIFIED_COLUMNS)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Current table: classified, batch_status, status_counts, samples
        or rejected_rows."""
        if name == "classified":
            return self.classified(spark)
        if name == "batch_status":
            return self.classified(spark).groupBy(*BATCH_KEYS).agg(
                F.count(F.lit(1)).alias("result_count"),
                F.count_if(F.col("is_oos")).alias("oos_count"),
                F.count_if(F.col("is_oot")).alias("oot_count"),
            ).withColumn("batch_status", status_of_counts(F.col("oos_count"), F.col("oot_count")))
        if name == "status_counts":
            return self.classified(spark).groupBy("product", "qc_status").agg(
                F.count(F.lit(1)).alias("result_count")
            )
        if name == "samples":
            return self._merged(spark).select("sample_id", "row_count", "conflict", "accepted")
        if name == "rejected_rows":
            schema = T.StructType(ASSAY_RESULTS_SCHEMA.fields + [T.StructField("reason", T.StringType())])
            return spark.read.schema(schema).parquet(
                f"{self.state_dir}/rejected"
            )
        raise KeyError(name)


def start_with(spark: SparkSession, settings: dict[str, str], writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with settings that the session has not chosen
    itself.  A query keeps the settings of its start, so the session's own are
    as before afterwards."""
    added = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in added:
            spark.conf.set(name, settings[name])
        return writer.start()
    finally:
        for name in added:
            spark.conf.unset(name)


def run_stream(spark: SparkSession, source: str, usable_approved: DataFrame, state_dir: str,
               max_files_per_trigger: int | None = None, cfg: QCConfig = DEFAULT_CONFIG,
               compact_every: int = 20) -> ResultStream:
    """Process every file available under source, then stop.  Calling it
    again with the same state_dir resumes where the last run stopped.

    max_files_per_trigger: the files of a micro-batch, by default as many as
    BATCH_BYTES allows."""
    state_dir = state_dir.rstrip("/")
    handler = ResultStream(usable_approved, state_dir, cfg, compact_every)
    reader = spark.readStream.schema(ASSAY_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if source.endswith(".parquet"):
        # A table stored as one file: the file source watches folders or
        # glob patterns, so the file is named by a pattern matching only it.
        source = f"{source[:-1]}[{source[-1]}]"
    rows = reader.parquet(source)
    samples = sample_versions_one_pass(rows).drop("conflict")
    labels = start_with(spark, STATE_ON_DISK, (
        samples.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir}/_checkpoint_samples")
        .trigger(availableNow=True)
    ))
    rejected = (
        rows.withColumn("reason", row_rejection_reason(cfg))
        .where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", f"{state_dir}/rejected")
        .option("checkpointLocation", f"{state_dir}/_checkpoint_rejected")
        .trigger(availableNow=True)
        .start()
    )
    labels.awaitTermination()
    rejected.awaitTermination()
    return handler


def quarantined(handler: ResultStream, spark: SparkSession) -> DataFrame:
    """Rejected sample_ids of the stream so far with their reason and rows:
    rows rejected on their own, and samples that met a differing row."""
    own = handler.read(spark, "rejected_rows").groupBy("sample_id", "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    conflicts = handler.read(spark, "samples").where(F.col("conflict")).select(
        "sample_id", F.lit("key_conflict").alias("reason"), F.col("row_count")
    )
    return own.unionByName(conflicts)
