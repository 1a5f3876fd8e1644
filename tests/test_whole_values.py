"""Values that are easy to lose: spaces, quotes, line breaks, microseconds,
empty fields, infinite and very large results.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from qcspark.config import REQUIRED_COLUMNS
from qcspark.operators import corrections, synth
from qcspark.operators.classify import analysed_results
from qcspark.plans import jobs, publish
from qcspark.plans.analysis import analyse
from qcspark.sources import storage
from qcspark.sources.tables import PRODUCTS_SCHEMA, RESULT_CORRECTIONS_SCHEMA

SCHEMA = (
    "sample_id string, batch_id string, product string, test_date timestamp_ntz, replicate double, assay_result_pct double, "
    "spec_lower_pct double, spec_upper_pct double, analyst_id string, instrument_id string"
)
DAY = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)


def results(spark, values, upper=105.0):
    rows = [(f"s{k}", "b1", "p", DAY, 1.0, float(v), 95.0, upper, "a", "i") for k, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).select(*REQUIRED_COLUMNS)


def test_csv_export_reads_back_equal(spark, tmp_path):
    texts = [" padded ", 'said "yes", twice', "two\nlines", "", None, "plain", '"']
    df = spark.createDataFrame([(k, t, DAY, 0.1) for k, t in enumerate(texts)], "k long, t string, d timestamp_ntz, x double")
    storage.write_csv(df, str(tmp_path / "out"))
    back = storage.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_infinite_result_is_out_of_specification(spark):
    a = analyse(results(spark, [99, 100, 101, float("inf")], upper=float("inf")))
    labels = {r.sample_id: r.qc_status for r in a.analysed.collect()}
    assert labels == {"s0": "PASS", "s1": "PASS", "s2": "PASS", "s3": "OOS"}
    limits = a.limits.first()
    assert (limits.reference_mean, limits.reference_sd, limits.reference_n) == (100.0, 1.0, 3)


def test_sample_ids_are_unique_with_many_batches(spark):
    products = spark.createDataFrame([(f"p{k}", "n", "f", 100.0, 1.0, 95.0, 105.0, 2, None) for k in range(12)], PRODUCTS_SCHEMA)
    plan = synth.sampling_plan(products, batches=1200)
    assert plan.select("sample_id").distinct().count() == 12 * 1200 * 2


def test_overrides_are_planted_in_generated_samples(spark):
    generated = results(spark, range(95, 105))
    given = spark.createDataFrame([(k, f"other{k}", 50.0, "r", "b", DAY) for k in range(10)], RESULT_CORRECTIONS_SCHEMA)
    planted = corrections.keyed_overrides(generated, synth.assign_to_samples(given, generated))
    assert planted.count() == 10 and planted.where("assay_result_pct = 50").count() > 0


def test_corrections_apply_once(spark):
    given = spark.createDataFrame([(7, "s1", 110.0, "r", "b", DAY)], RESULT_CORRECTIONS_SCHEMA)
    once = corrections.apply_result_corrections(analyse(results(spark, [99, 100, 101])).analysed, given)
    twice = corrections.apply_result_corrections(once, given)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    row = twice.where("sample_id = 's1'").first()
    assert (row.assay_result_pct, row.original_result_pct, row.correction_id, row.qc_status) == (110.0, 100.0, 7, "OOS")


def test_export_follows_a_changed_input(spark, tmp_path):
    base = str(tmp_path)
    filters = "SELECT 1L AS filter_id, 'o' AS owner, CAST(NULL AS ARRAY<STRING>) AS products, CAST(NULL AS ARRAY<STRING>) AS statuses, TIMESTAMP_NTZ'2025-01-01 00:00:00' AS created_at"
    spark.sql(filters).write.parquet(f"{base}/review_filters.parquet")
    for n in (3, 5):
        delivered = results(spark, range(98, 98 + n)).withColumns({c: F.lit("x") for c in ("remark", "source_file")})
        delivered.withColumn("loaded_at", F.col("test_date")).write.mode("overwrite").parquet(f"{base}/assay_results.parquet")
        assert publish.filtered_export(spark, base).first().exported_rows == n


def test_second_limits_row_of_a_product_is_an_error(spark):
    a = analyse(results(spark, [99, 100, 101]))
    assert analysed_results(a.accepted, a.limits).count() == 3
    with pytest.raises(Exception, match="more than one row of control limits for product p"):
        analysed_results(a.accepted, a.limits.union(a.limits)).collect()


def made_up_delivery(spark, tmp_path, values):
    delivered = results(spark, values).withColumns({
        "remark": F.lit(None).cast("string"), "source_file": F.lit("f"), "loaded_at": F.lit(DAY).cast("timestamp_ntz"),
    })
    delivered.write.mode("overwrite").parquet(str(tmp_path / "assay_results.parquet"))
    return str(tmp_path)


def test_corrections_are_merged_into_the_published_table_once(spark, tmp_path):
    base = made_up_delivery(spark, tmp_path, [99, 100, 101])
    rows = [(1, "s0", 120.0, "r", "b", DAY), (2, "unknown", 1.0, "r", "b", DAY)]
    spark.createDataFrame(rows, RESULT_CORRECTIONS_SCHEMA).write.parquet(f"{base}/result_corrections.parquet")
    for _ in range(2):
        got = {r.sample_id: (r.assay_result_pct, r.qc_status, r.original_result_pct, r.correction_id)
               for r in publish.apply_result_corrections(spark, base).collect()}
        assert got == {"s0": (120.0, "OOS", 99.0, 1), "s1": (100.0, "PASS", 100.0, None), "s2": (101.0, "PASS", 101.0, None)}


def test_reports_share_accepted_results_until_the_input_changes(spark, tmp_path):
    base = made_up_delivery(spark, tmp_path, [99, 100, 101])
    first = jobs.analysed_results(spark, base)
    assert set(jobs.status_counts(spark, base).inputFiles()) == set(first.inputFiles())
    made_up_delivery(spark, tmp_path, [99, 100, 101, 120])
    assert jobs.run_totals(spark, base).first().result_count == 4
