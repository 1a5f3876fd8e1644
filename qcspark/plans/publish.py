"""Runs that publish: the full QC run, table publication, CSV exports,
SQL views, per-filter exports, the review refresh and incremental refresh.

Output folders are arguments; the (spark, base_dir) jobs at the bottom of
the module choose a folder under the session's shared working folder.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcspark.config import ANALYSED_COLUMNS, BATCH_COLUMNS, DEFAULT_CONFIG, QCConfig
from qcspark.operators import reports, review
from qcspark.operators.batches import batch_summary
from qcspark.operators.classify import analysed_results, strip_derived
from qcspark.operators.corrections import apply_result_corrections as merge_corrections
from qcspark.operators.corrections import latest_corrections
from qcspark.operators.limits import baseline_sums, stats_from_sums, updated_sums, with_control_band
from qcspark.operators.validation import (
    accepted_from_versions,
    enforce,
    strict_checks,
    versions_and_conflicts,
    with_reasons,
)
from qcspark.plans.analysis import reliable_checkpoint
from qcspark.plans.report_sql import REPORTS
from qcspark.session import work_dir
from qcspark.sources import storage, tables

log = logging.getLogger(__name__)

PUBLISHED_TABLES = ("raw_results", "analysed_results", "batch_summary", "product_control_limits")
# Results are range-partitioned on (product, batch_id, sample_id): files cover
# narrow product and batch ranges for lookup, and the unique sample_id lets
# even a very large batch span several files and tasks.
RESULT_LAYOUT = {
    "cluster_by": ("product", "batch_id", "sample_id"),
    "sort_by": ("product", "batch_id", "test_date", "sample_id"),
}
BATCH_LAYOUT = {"cluster_by": ("product", "batch_id", "test_date"), "sort_by": ("product", "batch_id", "test_date")}


def output_dir_for(spark: SparkSession, base_dir: str, job: str) -> str:
    """A working folder for one job over one input folder."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, f"{job}-{tag}")


# ------------------------------------------------------------- full run


def run_analysis(delivered: DataFrame, out_dir: str, cfg: QCConfig = DEFAULT_CONFIG,
                 with_exports: bool = True, strict: bool = False) -> str:
    """Validate, fit limits once, label, summarise and publish every QC
    table, chart table and CSV export of one run; returns the run id.

    Each stage reads the previous stage's written table, so limits are
    fitted once and every output of the run uses the same values, and a
    lost executor recomputes from a written table rather than from the
    delivered files.  The completion marker is written last; a run that
    stops before it is never read, and a restart writes a new run.

    strict: first run every validation check over the delivered rows and
    stop with an error naming the first failed check, writing nothing,
    instead of quarantining rejected rows."""
    spark = delivered.sparkSession
    if strict:
        enforce(strict_checks(delivered, cfg))
    delivered = strip_derived(delivered)
    # The versions of the samples serve both the accepted rows and the
    # conflicting sample_ids.
    versions, conflicts = versions_and_conflicts(delivered, reliable_checkpoint(spark))
    rows = Observation()
    judged = with_reasons(delivered, cfg, conflicts).observe(rows, F.count(F.lit(1)).alias("delivered"))
    return publish_run(
        accepted_from_versions(versions, conflicts, cfg), judged.where("reason IS NOT NULL"), lambda accepted: baseline_sums(accepted, cfg),
        lambda: rows.get["delivered"], out_dir, cfg, with_exports,
    )


def publish_run(accepted: DataFrame, quarantined: DataFrame, sums_of: Callable[[DataFrame], DataFrame],
                delivered_rows: Callable[[], int], out_dir: str, cfg: QCConfig, with_exports: bool) -> str:
    """Write all tables of a run from its accepted and quarantined rows; returns the run id.

    sums_of gives the baseline sums of the written accepted rows;
    delivered_rows, called after the quarantine is written, the number of
    delivered rows."""
    spark = accepted.sparkSession
    run_id = storage.new_run_id()

    def write(df, name, **layout):
        storage.write_table(df, out_dir, run_id, name, **layout)
        return spark.read.parquet(storage.run_path(out_dir, run_id, name))

    samples, rejected, labels = Observation(), Observation(), Observation()
    count = F.count(F.lit(1))
    accepted = write(accepted, "raw_results", observe=(samples, count.alias("accepted")), **RESULT_LAYOUT)
    write(quarantined, "quarantined_results", observe=(rejected, count.alias("quarantined")))
    delivered = {"delivered": delivered_rows()}
    sums = write(sums_of(accepted), "baseline_sums")
    limits = write(with_control_band(stats_from_sums(sums), cfg), "product_control_limits")
    missing = {
        "null_product": F.col("product").isNull(), "null_batch": F.col("batch_id").isNull(),
        "no_limits": F.col("product").isNotNull() & F.col("control_lower_3sd").isNull(),
    }
    # While the limits are small enough to broadcast, rows are labelled where they lie, in the order of raw_results.
    analysed = write(analysed_results(accepted, limits, cfg.keep_unmatched), "analysed_results", observe=(
        labels, count.alias("analysed"), *[F.count_if(c).alias(name) for name, c in missing.items()]))
    write(reconciliation(spark, delivered | samples.get | rejected.get | labels.get), "record_reconciliation")
    batches = write(batch_summary(analysed, cfg), "batch_summary", **BATCH_LAYOUT)
    ckpt = reliable_checkpoint(spark)
    write(reports.control_chart_points(analysed, ckpt), "control_chart_points")
    write(reports.control_chart_lines(analysed, limits), "control_chart_lines")
    names = ["raw_results", "quarantined_results", "baseline_sums", "product_control_limits", "analysed_results",
             "batch_summary", "control_chart_points", "control_chart_lines", "record_reconciliation"]
    if with_exports:
        for name, df in (("analysed_results", analysed), ("batch_summary", batches)):
            storage.write_csv(df, storage.run_path(out_dir, run_id, f"csv/{name}"))
    storage.log_run(spark, out_dir, run_id, "qc_analysis_run", names)
    return run_id


def reconciliation(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """One row that accounts for every delivered row: it was quarantined,
    repeats an analysed result, or was analysed.  Results that lack a product, a
    batch or control limits are counted too.  All of it is logged as a warning
    where something is missing."""
    n = dict.fromkeys(("delivered", "quarantined", "accepted", "analysed", "null_product", "null_batch", "no_limits"), 0) | counts
    repeated = n["delivered"] - n["quarantined"] - n["accepted"]
    if n["accepted"] != n["analysed"]:
        log.warning("%d accepted results were not analysed", n["accepted"] - n["analysed"])
    for name in ("null_product", "null_batch", "no_limits"):
        if n[name]:
            log.warning("%s: %d analysed results", name, n[name])
    row = (n["delivered"], n["quarantined"], repeated, n["analysed"], n["null_product"], n["null_batch"], n["no_limits"])
    names = ("delivered_rows", "quarantined_rows", "repeated_rows", "analysed_rows", "null_product", "null_batch", "no_limits")
    return spark.createDataFrame([row], ", ".join(f"{name} long" for name in names)).coalesce(1)


def run_summary_of(spark: SparkSession, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Rows per label and the totals row of a published run."""
    return reports.run_summary(storage.read_published(spark, out_dir, "analysed_results", run_id))


def publish_qc_tables(accepted: DataFrame, analysed: DataFrame, batches: DataFrame, limits: DataFrame,
                      out_dir: str) -> tuple[str, DataFrame]:
    """Replace the four published tables together; returns the run id and
    the row counts read back from the published tables."""
    spark = accepted.sparkSession
    run_id = storage.new_run_id()
    storage.write_table(accepted, out_dir, run_id, "raw_results", **RESULT_LAYOUT)
    storage.write_table(analysed, out_dir, run_id, "analysed_results", **RESULT_LAYOUT)
    storage.write_table(batches, out_dir, run_id, "batch_summary", **BATCH_LAYOUT)
    storage.write_table(limits, out_dir, run_id, "product_control_limits")
    storage.log_run(spark, out_dir, run_id, "publish", list(PUBLISHED_TABLES))
    counts = None
    for name in PUBLISHED_TABLES:
        c = storage.read_published(spark, out_dir, name, run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return run_id, counts


def register_views(spark: SparkSession, out_dir: str, run_id: str | None = None) -> str:
    """Register the published tables of a run for SQL under their names."""
    run_id = run_id or storage.latest_run(spark, out_dir)
    for name in PUBLISHED_TABLES:
        storage.read_published(spark, out_dir, name, run_id).createOrReplaceTempView(name)
    return run_id


def view_counts(spark: SparkSession) -> DataFrame:
    """Row count of each registered view, counted in SQL."""
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in PUBLISHED_TABLES)
    )


def sql_report(spark: SparkSession, name: str) -> DataFrame:
    """One of the four reports, run as SQL against the registered views."""
    return spark.sql(REPORTS[name])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write one CSV export and return its data-line count read back."""
    storage.write_csv(df, path)
    return storage.read_csv(df.sparkSession, path, df.schema).agg(F.count(F.lit(1)).alias("row_count"))


def export_filters_csv(filtered: DataFrame, filters: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """One CSV export folder per filter with the eighteen analysed columns;
    a filter that selects nothing gets a file with the header only.
    Returns the data lines read back per filter.

    The rebalance hint gathers small filters in one task and spreads large ones
    over several, so the number of files follows the size of the data."""
    spark = filtered.sparkSession
    base = storage.run_path(out_dir, run_id, "filtered_export")
    (
        filtered.hint("rebalance", "filter_id").sortWithinPartitions("filter_id")
        .write.mode("errorifexists")
        .partitionBy("filter_id")
        .options(**storage.CSV_OPTIONS, **storage.CSV_FILES)
        .option("emptyValue", '""')
        .csv(base)
    )
    written = spark.read.schema(
        storage_schema(filtered).add("filter_id", T.LongType())
    ).options(**storage.CSV_OPTIONS).option("multiLine", True).csv(base)
    counts = written.groupBy("filter_id").agg(F.count(F.lit(1)).alias("exported_rows"))
    result = filters.select("filter_id").join(counts, "filter_id", "left").select(
        "filter_id", F.coalesce("exported_rows", F.lit(0)).cast("bigint").alias("exported_rows")
    )
    # The header of every empty filter is a record of column names; one job writes them all.
    header = [F.lit(f.name).alias(f.name) for f in storage_schema(filtered).fields]
    empty = result.where(F.col("exported_rows") == 0).select("filter_id", *header)
    empty.write.mode("append").partitionBy("filter_id").options(**storage.CSV_OPTIONS | {"header": "false"}).csv(base)
    return result


def storage_schema(filtered: DataFrame):
    """Schema of a per-filter export: the analysed columns without filter_id."""
    return T.StructType([f for f in filtered.schema.fields if f.name != "filter_id"])


# -------------------------------------------------------- review refresh


def refresh_review(spark: SparkSession, published_dir: str, filters: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Everything the review page shows, for every saved filter, from the
    published tables without refitting: flagged results, batches for
    review, chart points and lines, CSV exports and the KPIs."""
    source = storage.latest_run(spark, published_dir)
    analysed = storage.read_published(spark, published_dir, "analysed_results", source)
    batches = storage.read_published(spark, published_dir, "batch_summary", source)
    limits = storage.read_published(spark, published_dir, "product_control_limits", source)
    run_id = storage.new_run_id()
    selected = review.filter_results(analysed, filters)
    selected_batches = review.filter_batches(batches, filters)
    storage.write_table(review.flagged_results(selected), out_dir, run_id, "flagged_results")
    storage.write_table(review.batches_for_review(selected_batches), out_dir, run_id, "batches_for_review")
    points = review.filtered_chart_points(analysed, filters, reliable_checkpoint(spark))
    points = spark.read.parquet(storage.write_table(points, out_dir, run_id, "filtered_chart_points"))
    charted = points.select("product").distinct()
    lines = reports.control_chart_lines(analysed, limits).join(charted, "product", "left_semi")
    storage.write_table(lines, out_dir, run_id, "control_chart_lines")
    exported = export_filters_csv(selected, filters, out_dir, run_id)
    kpis = review.filter_kpis(analysed, batches, filters)
    storage.write_table(kpis, out_dir, run_id, "filter_kpis")
    for row in exported.where(F.col("exported_rows") == 0).toLocalIterator():
        log.warning("review filter %s selects no results", row["filter_id"])
    storage.log_run(spark, out_dir, run_id, "review_refresh",
                    ["flagged_results", "batches_for_review", "filtered_chart_points", "control_chart_lines",
                     "filtered_export", "filter_kpis"])
    return run_id, storage.read_published(spark, out_dir, "filter_kpis", run_id)


# --------------------------------------------------- incremental refresh

REFRESH_LOG = "_refresh_log"
PUBLISHED_LOG = "_refresh_published"


def _read_log(spark: SparkSession, path: str, schema: str) -> list:
    try:
        return spark.read.schema(schema).json(path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _ingested(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    rows = _read_log(spark, f"{state_dir}/{REFRESH_LOG}", "refresh_no long, attempt string")
    return sorted((r["refresh_no"], r["attempt"]) for r in rows)


PUBLISHED_SCHEMA = "refresh_no long, run_id string, config string"


def _last_published(spark: SparkSession, state_dir: str) -> tuple[int, str | None, str | None]:
    """The last refresh that was published, its run and its settings."""
    rows = _read_log(spark, f"{state_dir}/{PUBLISHED_LOG}", PUBLISHED_SCHEMA)
    return max(((r["refresh_no"], r["run_id"], r["config"]) for r in rows), default=(0, None, None), key=lambda r: r[:2])


def ingest_new_files(delivered: DataFrame, state_dir: str, max_files: int | None = None) -> tuple[int, int]:
    """Keep the rows that no earlier refresh took.

    A source file can be loaded in several parts, so a refresh records the load
    times that it took of each file.  This list and the rows go into a fresh attempt folder, then
    (refresh_no, attempt) is appended to the refresh log; only logged
    attempts count, so a refresh that stops before logging is redone from
    scratch and no file is skipped or taken twice.  Returns the refresh
    number and the number of files taken (0 takes nothing and logs
    nothing)."""
    spark = delivered.sparkSession
    state_dir = state_dir.rstrip("/")
    attempts = _ingested(spark, state_dir)
    load = ["source_file", "loaded_at"]
    loads = delivered.select(*load).distinct()
    if attempts:
        done = spark.read.parquet(*[f"{state_dir}/files/{n}-{a}" for n, a in attempts])
        loads = loads.join(done, load, "left_anti")
    if max_files is not None:
        files = loads.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
        files = files.orderBy("first_loaded", "source_file").limit(max_files)
        loads = loads.join(files, "source_file", "left_semi")
    refresh_no = 1 + max([n for n, _ in attempts], default=0)
    attempt = storage.new_run_id()
    files_path = f"{state_dir}/files/{refresh_no}-{attempt}"
    loads.write.parquet(files_path)
    new_loads = spark.read.parquet(files_path)
    taken = new_loads.select("source_file").distinct().count()
    if taken == 0:
        return refresh_no - 1, 0
    delivered.join(new_loads, load, "left_semi").write.parquet(f"{state_dir}/rows/{refresh_no}-{attempt}")
    spark.createDataFrame([(refresh_no, attempt)], "refresh_no long, attempt string").coalesce(1).write.mode(
        "append"
    ).json(f"{state_dir}/{REFRESH_LOG}")
    return refresh_no, taken


def republish(spark: SparkSession, state_dir: str, delivered_schema: T.StructType,
              cfg: QCConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the QC tables over every kept row and mark the refresh they
    cover; returns the run summary.  They build on the last published refresh,
    unless there is none or it had other settings."""
    state_dir = state_dir.rstrip("/")
    attempts = _ingested(spark, state_dir)
    published = f"{state_dir}/published"
    before, last_run, settings = _last_published(spark, state_dir)

    def rows_of(refreshes: list[tuple[int, str]]) -> DataFrame:
        paths = [f"{state_dir}/rows/{n}-{a}" for n, a in refreshes]
        return spark.read.schema(delivered_schema).parquet(*paths) if paths else spark.createDataFrame([], delivered_schema)

    if last_run is None or settings != repr(cfg):
        run_id = run_analysis(rows_of(attempts), published, cfg)
    else:
        earlier, new = (rows_of([a for a in attempts if (a[0] > before) == late]) for late in (False, True))
        run_id = extend_run(earlier, new, published, last_run, cfg)
    upto = max((n for n, _ in attempts), default=0)
    spark.createDataFrame([(upto, run_id, repr(cfg))], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(
        f"{state_dir}/{PUBLISHED_LOG}"
    )
    return run_summary_of(spark, published, run_id)


def extend_run(earlier: DataFrame, new: DataFrame, out_dir: str, last_run: str, cfg: QCConfig = DEFAULT_CONFIG) -> str:
    """Publish a run over earlier and new rows, given the last run over the
    earlier ones; returns the run id.  The tables equal those of run_analysis
    over all rows.

    A new row can change only what became of its own sample.  So all rows of
    the samples that new rows name are judged again, and take the place of what
    the last run says of these samples.  Other samples are copied, and limits
    are fitted from the last run's baseline sums."""
    spark = new.sparkSession
    ckpt = reliable_checkpoint(spark)
    earlier, new = strip_derived(earlier), strip_derived(new)

    def last(name: str) -> DataFrame:
        return storage.read_published(spark, out_dir, name, last_run)

    named = ckpt(new.where("sample_id IS NOT NULL").select("sample_id").distinct())
    rows = ckpt(new.unionByName(earlier.join(named, "sample_id", "left_semi")))
    versions, conflicts = versions_and_conflicts(rows, ckpt)
    judged = with_reasons(rows, cfg, conflicts).where("reason IS NOT NULL")
    accepted = ckpt(accepted_from_versions(versions, conflicts, cfg))
    copied = last("quarantined_results").join(named, "sample_id", "left_anti")
    quarantined = judged.unionByName(copied, allowMissingColumns=True).select(*judged.columns)
    raw = last("raw_results")

    def sums_of(all_accepted: DataFrame) -> DataFrame:
        removed = baseline_sums(raw.join(named, "sample_id", "left_semi"), cfg)
        return updated_sums(last("baseline_sums"), removed, baseline_sums(accepted, cfg), all_accepted, ckpt, cfg)

    return publish_run(
        raw.join(named, "sample_id", "left_anti").unionByName(accepted), quarantined, sums_of,
        lambda: last("record_reconciliation").first()["delivered_rows"] + new.count(), out_dir, cfg, with_exports=True,
    )


def incremental_refresh(delivered: DataFrame, state_dir: str, max_files: int | None = None,
                        cfg: QCConfig = DEFAULT_CONFIG) -> tuple[int, DataFrame]:
    """One refresh: take the rows not processed yet, of max_files files, add
    them to the kept rows and republish the QC tables over all kept rows.
    Returns the number of files taken and the run summary.

    Earlier rows are neither validated nor fitted again (see extend_run).
    Limits use all history, so results are labelled anew.  When no file is new,
    the tables are republished only if an earlier refresh stopped after keeping
    its rows but before publishing them."""
    spark = delivered.sparkSession
    state_dir = state_dir.rstrip("/")
    refresh_no, taken = ingest_new_files(delivered, state_dir, max_files)
    published = f"{state_dir}/published"
    if taken == 0 and _last_published(spark, state_dir)[0] >= refresh_no and storage.latest_run(spark, published):
        return 0, run_summary_of(spark, published)
    return taken, republish(spark, state_dir, delivered.schema, cfg)


# --------------------------------------------- jobs over an input folder


def qc_analysis_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full QC run over the delivered results; returns the run summary."""
    out = output_dir_for(spark, base_dir, "qc-run")
    run_id = run_analysis(tables.assay_results(spark, base_dir), out)
    return run_summary_of(spark, out, run_id)


def publish_qc_tables_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyse the delivered results and replace the four published tables together; returns the row counts read back."""
    from qcspark.plans.analysis import analyse

    a = analyse(tables.assay_results(spark, base_dir))
    _, counts = publish_qc_tables(a.accepted, a.analysed, a.batches, a.limits,
                                  output_dir_for(spark, base_dir, "published"))
    return counts


def csv_result_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export analysed results and the batch summary as CSV with a header; returns the data lines read back."""
    from qcspark.plans.analysis import analyse

    a = analyse(tables.assay_results(spark, base_dir))
    out = output_dir_for(spark, base_dir, "csv-exports")
    run_id = storage.new_run_id()
    parts = []
    for name, df in (("analysed_results", a.analysed.select(*ANALYSED_COLUMNS)),
                     ("batch_summary", a.batches.select(*BATCH_COLUMNS))):
        counted = export_csv(df, storage.run_path(out, run_id, name))
        parts.append(counted.select(F.lit(name).alias("export_name"), "row_count"))
    storage.log_run(spark, out, run_id, "csv_exports", ["analysed_results", "batch_summary"])
    return parts[0].unionByName(parts[1])


# Part of the identity of a published run: raised when its tables change.
PUBLISHED_FORMAT = 4


def published_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder of the published tables of base_dir as it is now, publishing
    them first when no run over the same input has completed yet.  Its readers
    take the tables, so the run writes no CSV copies of them; qc_analysis_run
    and csv_result_exports do."""
    out = output_dir_for(spark, base_dir, f"qc-run-{PUBLISHED_FORMAT}-{tables.identity(spark, base_dir, 'assay_results')}")
    if storage.latest_run(spark, out) is None:
        run_analysis(tables.assay_results(spark, base_dir), out, with_exports=False)
    return out


def record_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every delivered row, from delivery to publication."""
    return storage.read_published(spark, published_dir(spark, base_dir), "record_reconciliation")


def sql_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the published tables for SQL by name and write the four reports that SQL gives over
    them; returns each view's row count counted in SQL."""
    published = published_dir(spark, base_dir)
    register_views(spark, published)
    out, run_id = output_dir_for(spark, base_dir, "sql-reports"), storage.new_run_id()
    for name in REPORTS:
        storage.write_table(sql_report(spark, name), out, run_id, name)
    storage.log_run(spark, out, run_id, "sql_reports", list(REPORTS))
    return view_counts(spark)


def filtered_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one CSV per saved filter with its selected results; returns the data lines written per filter."""
    published = published_dir(spark, base_dir)
    analysed = storage.read_published(spark, published, "analysed_results")
    filters = tables.review_filters(spark, base_dir)
    selected = review.filter_results(analysed, filters)
    out = output_dir_for(spark, base_dir, "filtered-export")
    run_id = storage.new_run_id()
    result = export_filters_csv(selected, filters, out, run_id)
    result = reliable_checkpoint(spark)(result)
    storage.log_run(spark, out, run_id, "filtered_export", ["filtered_export"])
    return result


def apply_result_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge corrections into the published analysed results by sample_id, relabel the corrected rows
    against their existing limits and publish the corrected table beside the run that it corrects.
    Applying the same corrections again starts from the corrected table and changes nothing."""
    published = published_dir(spark, base_dir)
    source = storage.latest_run(spark, published)
    corrected = f"{published}/corrected/{source}-{tables.identity(spark, base_dir, 'result_corrections')}"
    before = storage.latest_run(spark, corrected)
    if before is None:
        analysed = storage.read_published(spark, published, "analysed_results", source)
    else:
        analysed = storage.read_published(spark, corrected, "analysed_results", before)
    corrections = tables.result_corrections(spark, base_dir)
    latest = reliable_checkpoint(spark)(latest_corrections(corrections))
    run_id = storage.new_run_id()
    merged = merge_corrections(analysed, corrections, latest)
    # While the corrections are small enough to broadcast, rows stay in the order of the published table.
    storage.write_table(merged, corrected, run_id, "analysed_results")
    storage.log_run(spark, corrected, run_id, "corrections", ["analysed_results"])
    return storage.read_published(spark, corrected, "analysed_results", run_id)


def review_dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every saved filter's review outputs from the published tables; returns the KPIs per filter."""
    published = published_dir(spark, base_dir)
    out = output_dir_for(spark, base_dir, "review")
    _, kpis = refresh_review(spark, published, tables.review_filters(spark, base_dir), out)
    return kpis


def incremental_qc_refresh(spark: SparkSession, base_dir: str, refreshes: int = 3) -> DataFrame:
    """Refresh from a fresh state in a few steps of source files, as new
    deliveries would arrive, and return the summary of the last one."""
    delivered = tables.assay_results(spark, base_dir)
    state = output_dir_for(spark, base_dir, f"incremental-{storage.new_run_id()}")
    n_files = delivered.select("source_file").distinct().count()
    step = max(1, -(-n_files // refreshes))
    while True:
        taken, summary = incremental_refresh(delivered, state, max_files=step)
        if taken == 0:
            return summary
