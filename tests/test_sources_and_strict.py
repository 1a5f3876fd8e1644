"""Reading delivered results from CSV by header, and strict runs that
stop before writing.  The CSV rows are made up for the test."""

import pytest

from qcspark.operators.validation import ValidationError, check_required_columns
from qcspark.plans import publish
from qcspark.sources import storage
from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA
from tests.fixtures import fixture_rows

CSV = """instrument_id,sample_id,product,batch_id,test_date,replicate,assay_result_pct,spec_upper_pct,spec_lower_pct,analyst_id,note
I1,S-1,P1,B1,2025-01-09,1,100.5,103,97,007,first
I2,S-2,P1,B1,2025-01-09 10:30:00,2.0,NA,103,97,7,"with, comma"
I3,S-3,P1,B1,2025-02-30,3,abc,103,97,None,
I1,S-4,P1,B2,01/09/2025,1,1.5d,103,97,null,x
"""


def test_strict_run_stops_before_writing(spark, tmp_path):
    rows = fixture_rows()
    rows[1] = (rows[0][0],) + rows[1][1:]
    rows[2] = rows[2][:3] + (None,) + rows[2][4:]
    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    out = str(tmp_path / "strict")
    with pytest.raises(ValidationError, match="unique_key"):
        publish.run_analysis(delivered, out, strict=True)
    assert storage.latest_run(spark, out) is None
    clean = spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA)
    run_id = publish.run_analysis(clean, out, strict=True)
    assert storage.latest_run(spark, out) == run_id


def test_validated_results_passes_clean_rows_and_stops_on_bad_ones(spark):
    from qcspark.operators.validation import validated_results

    clean = spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA)
    assert validated_results(clean).count() == 27
    rows = fixture_rows()
    rows[4] = rows[4][:4] + (0.0,) + rows[4][5:]
    with pytest.raises(ValidationError, match="replicate_range"):
        validated_results(spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA))


def test_a_large_csv_export_is_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(storage.CSV_FILES, "maxRecordsPerFile", 10)
    rows = spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA).coalesce(1)
    storage.write_csv(rows, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("*.csv"))) == 3
    back = storage.read_csv(spark, str(tmp_path / "export"), rows.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_strict_counts_keep_only_the_id_of_each_sample(spark):
    from qcspark.config import DEFAULT_CONFIG
    from qcspark.operators.validation import strict_counts

    rows = [list(r) for r in fixture_rows()]
    rows += [rows[0], rows[0][:2] + ["another product"] + rows[0][3:], [None] + rows[1][1:], [None] + rows[2][1:2] + [None] + rows[2][3:]]
    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    counts = strict_counts(delivered, DEFAULT_CONFIG)
    assert counts.first()["violations"] == [0, 0, 4, 0, 0, 0, 1]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    by_sample = [line for line in plan.splitlines() if "Aggregate(keys=[sample_id" in line]
    assert by_sample and all("functions=[]" in line for line in by_sample)
    assert strict_counts(delivered.limit(0), DEFAULT_CONFIG).first()["violations"] == [0, 1, 0, 0, 0, 0, 0]
