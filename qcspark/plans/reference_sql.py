"""Reference SQL of the QC jobs, for checking them on another engine.

Each constant is one standalone SELECT over the input tables registered
as views under their own names (assay_results, approved_limits,
result_corrections, review_filters, lab_export_lines, products).  The
statements are written for DuckDB and state what each job returns;
the tests run them and compare the rows with the Spark jobs.  Means and
deviations use the same exact decimal sums as the jobs.
"""

from __future__ import annotations

REQUIRED = (
    "sample_id, batch_id, product, test_date, replicate, assay_result_pct, "
    "spec_lower_pct, spec_upper_pct, analyst_id, instrument_id"
)
ANALYSED = (
    REQUIRED + ", reference_mean, reference_sd, reference_n, control_lower_3sd, "
    "control_upper_3sd, is_oos, is_oot, qc_status"
)


def _exact_mean(x: str) -> str:
    dec = f"TRY_CAST(CASE WHEN isfinite({x}) THEN {x} END AS DECIMAL(38,3))"
    exact = f"(isfinite({x}) AND CAST({dec} AS DOUBLE) = {x})"
    n = f"count({x})"
    pinf = f"count(*) FILTER (WHERE {x} = 'inf'::DOUBLE)"
    ninf = f"count(*) FILTER (WHERE {x} = '-inf'::DOUBLE)"
    nan = f"count(*) FILTER (WHERE isnan({x}))"
    inexact = f"count(*) FILTER (WHERE isfinite({x}) AND NOT {exact})"
    fmin = f"min({x}) FILTER (WHERE isfinite({x}))"
    fmax = f"max({x}) FILTER (WHERE isfinite({x}))"
    raw = (
        f"CASE WHEN {inexact} > 0 THEN avg({x}) "
        f"ELSE CAST(sum(CASE WHEN {exact} THEN {dec} END) AS DOUBLE) / CAST({n} AS DOUBLE) END"
    )
    return (
        f"(CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {nan} > 0 OR ({pinf} > 0 AND {ninf} > 0) THEN 'nan'::DOUBLE "
        f"WHEN {pinf} > 0 THEN 'inf'::DOUBLE WHEN {ninf} > 0 THEN '-inf'::DOUBLE "
        f"ELSE least(greatest({raw}, {fmin}), {fmax}) END)"
    )


def _round(x: str, n: int) -> str:
    return (
        f"(CASE WHEN isfinite({x}) THEN CAST(round(TRY_CAST({x} AS DECIMAL(38,10)), {n}) AS DOUBLE) "
        f"ELSE {x} END)"
    )


def _exact_rounded_mean(x: str, n_dec: int) -> str:
    """Mean rounded exactly from the decimal sum, halves away from zero,
    on the exact path; otherwise the rounded floating mean."""
    dec = f"TRY_CAST(CASE WHEN isfinite({x}) THEN {x} END AS DECIMAL(38,3))"
    exact = f"(isfinite({x}) AND CAST({dec} AS DOUBLE) = {x})"
    t = f"CAST(sum(CASE WHEN {exact} THEN {dec} END) * {10 ** n_dec} AS HUGEINT)"
    n = f"count({x})"
    q = f"(CASE WHEN {t} >= 0 THEN ({t} * 2 + {n}) // ({n} * 2) ELSE -((-{t} * 2 + {n}) // ({n} * 2)) END)"
    on_exact = (
        f"{n} > 0 AND count(*) FILTER (WHERE NOT isfinite({x})) = 0 "
        f"AND count(*) FILTER (WHERE isfinite({x}) AND NOT {exact}) = 0"
    )
    return (
        f"(CASE WHEN {on_exact} THEN CAST({q} AS DOUBLE) / {float(10 ** n_dec)} "
        f"ELSE {_round(_exact_mean(x), n_dec)} END)"
    )


def _exact_sd(x: str) -> str:
    dec = f"CAST({x} AS DECIMAL(38,3))"
    n = f"count({x})"
    inexact = f"count(*) FILTER (WHERE CAST({dec} AS DOUBLE) <> {x})"
    num = f"(CAST({n} AS DECIMAL(20,0)) * sum({dec} * {dec}) - sum({dec}) * sum({dec}))"
    var = f"CAST({num} AS DOUBLE) / (CAST({n} AS DOUBLE) * CAST({n} - 1 AS DOUBLE))"
    return (
        f"(CASE WHEN {n} < 2 THEN NULL WHEN {inexact} > 0 THEN stddev_samp({x}) "
        f"ELSE sqrt(greatest({var}, 0.0)) END)"
    )


def _accepted_cte(source: str = "assay_results") -> str:
    return f"""
versions AS (
    SELECT sample_id, count(*) AS version_count
    FROM (SELECT DISTINCT {REQUIRED} FROM {source} WHERE sample_id IS NOT NULL) d
    GROUP BY sample_id
),
accepted AS (
    SELECT DISTINCT {', '.join('a.' + c.strip() for c in REQUIRED.split(','))}
    FROM {source} a JOIN versions v ON a.sample_id = v.sample_id
    WHERE v.version_count = 1
      AND a.test_date IS NOT NULL
      AND a.replicate IS NOT NULL AND NOT isnan(a.replicate)
      AND a.assay_result_pct IS NOT NULL AND NOT isnan(a.assay_result_pct)
      AND a.spec_lower_pct IS NOT NULL AND NOT isnan(a.spec_lower_pct)
      AND a.spec_upper_pct IS NOT NULL AND NOT isnan(a.spec_upper_pct)
      AND a.spec_lower_pct < a.spec_upper_pct
      AND a.replicate BETWEEN 1 AND 20
)"""


def _limits_cte(accepted: str = "accepted", name: str = "limits", where: str = "TRUE") -> str:
    x = "assay_result_pct"
    return f"""
{name}_stats AS (
    SELECT product,
           {_exact_mean(x)} AS reference_mean,
           {_exact_sd(x)} AS reference_sd,
           count(*) AS reference_n
    FROM {accepted}
    WHERE product IS NOT NULL AND {x} BETWEEN spec_lower_pct AND spec_upper_pct AND {where}
    GROUP BY product
),
{name} AS (
    SELECT *, reference_mean - 3.0 * reference_sd AS control_lower_3sd,
              reference_mean + 3.0 * reference_sd AS control_upper_3sd
    FROM {name}_stats
)"""


def _flags(lcl: str, ucl: str) -> str:
    oos = "COALESCE(NOT ((isfinite(assay_result_pct) AND assay_result_pct BETWEEN spec_lower_pct AND spec_upper_pct)), TRUE)"
    oot = f"(NOT {oos} AND COALESCE(NOT (assay_result_pct BETWEEN {lcl} AND {ucl}), FALSE))"
    return (
        f"{oos} AS is_oos, {oot} AS is_oot, "
        f"CASE WHEN {oos} THEN 'OOS' WHEN {oot} THEN 'OOT' ELSE 'PASS' END AS qc_status"
    )


def _analysed_cte(source: str = "assay_results") -> str:
    return f"""{_accepted_cte(source)},
{_limits_cte()},
analysed AS (
    SELECT a.*, l.reference_mean, l.reference_sd, l.reference_n,
           l.control_lower_3sd, l.control_upper_3sd,
           {_flags('l.control_lower_3sd', 'l.control_upper_3sd')}
    FROM accepted a LEFT JOIN limits l ON a.product = l.product
),
batches AS (
    SELECT product, batch_id, test_date,
           {_exact_mean('assay_result_pct')} AS mean_assay_pct,
           min(assay_result_pct) AS min_assay_pct,
           max(assay_result_pct) AS max_assay_pct,
           count(*) AS result_count,
           count(*) FILTER (WHERE is_oos) AS oos_count,
           count(*) FILTER (WHERE is_oot) AS oot_count
    FROM analysed GROUP BY product, batch_id, test_date
),
batch_summary AS (
    SELECT *, CASE WHEN oos_count > 0 THEN 'OOS' WHEN oot_count > 0 THEN 'OOT' ELSE 'PASS' END AS batch_status
    FROM batches
)"""


def _filters_cte() -> str:
    return """
filter_results AS (
    SELECT f.filter_id, a.*
    FROM analysed a JOIN review_filters f
      ON (f.products IS NULL OR list_contains(f.products, a.product))
     AND (f.statuses IS NULL OR list_contains(f.statuses, a.qc_status))
),
filter_batches AS (
    SELECT f.filter_id, b.*
    FROM batch_summary b JOIN review_filters f
      ON (f.products IS NULL OR list_contains(f.products, b.product))
)"""


ACCEPTED_RESULTS_SQL = f"WITH {_accepted_cte()} SELECT * FROM accepted"

QUARANTINED_RESULTS_SQL = f"""
WITH versions AS (
    SELECT sample_id, count(*) AS version_count
    FROM (SELECT DISTINCT {REQUIRED} FROM assay_results WHERE sample_id IS NOT NULL) d
    GROUP BY sample_id
),
reasons AS (
    SELECT r.*,
      CASE WHEN r.sample_id IS NULL THEN 'missing_key'
           WHEN r.test_date IS NULL OR r.replicate IS NULL OR isnan(r.replicate)
             OR r.assay_result_pct IS NULL OR isnan(r.assay_result_pct)
             OR r.spec_lower_pct IS NULL OR isnan(r.spec_lower_pct)
             OR r.spec_upper_pct IS NULL OR isnan(r.spec_upper_pct) THEN 'invalid_value'
           WHEN r.spec_lower_pct >= r.spec_upper_pct THEN 'spec_order'
           WHEN NOT (r.replicate BETWEEN 1 AND 20) THEN 'replicate_range'
           WHEN v.version_count > 1 THEN 'key_conflict'
      END AS reason
    FROM assay_results r LEFT JOIN versions v ON r.sample_id = v.sample_id
)
SELECT * EXCLUDE (version_count) FROM reasons WHERE reason IS NOT NULL
""".replace("SELECT r.*,", "SELECT r.*, v.version_count,")

QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({QUARANTINED_RESULTS_SQL})
SELECT source_file, reason, count(*) AS rejected_rows FROM q GROUP BY source_file, reason
"""

IN_SPEC_ROWS_SQL = f"""WITH {_accepted_cte()}
SELECT * FROM accepted WHERE (isfinite(assay_result_pct) AND assay_result_pct BETWEEN spec_lower_pct AND spec_upper_pct)"""

REFERENCE_STATS_SQL = f"""WITH {_accepted_cte()}, {_limits_cte()}
SELECT product, reference_mean, reference_sd, reference_n FROM limits"""

PRODUCT_CONTROL_LIMITS_SQL = f"""WITH {_accepted_cte()}, {_limits_cte()}
SELECT product, reference_mean, reference_sd, reference_n, control_lower_3sd, control_upper_3sd FROM limits"""

CHECK_BASELINE_SIZE_SQL = f"""WITH {_accepted_cte()}, {_limits_cte()}
SELECT count(*) FILTER (WHERE reference_n < 2 OR reference_sd IS NULL OR isnan(reference_sd)) AS violations
FROM limits"""

ANALYSED_RESULTS_SQL = f"WITH {_analysed_cte()} SELECT {ANALYSED} FROM analysed"

BATCH_SUMMARY_SQL = f"WITH {_analysed_cte()} SELECT * FROM batch_summary"

CANONICAL_ORDER_SQL = f"""WITH {_analysed_cte()}
SELECT sample_id, row_number() OVER (ORDER BY product NULLS LAST, test_date NULLS LAST,
    batch_id NULLS LAST, replicate NULLS LAST, sample_id NULLS LAST) - 1 AS position
FROM analysed"""

BATCH_ORDER_SQL = f"""WITH {_analysed_cte()}
SELECT product, batch_id, test_date,
       row_number() OVER (ORDER BY product NULLS LAST, test_date NULLS LAST, batch_id NULLS LAST) - 1 AS position
FROM batch_summary"""

INVESTIGATION_LIST_SQL = f"""WITH {_analysed_cte()}
SELECT a.sample_id, a.product, a.batch_id, a.test_date, a.replicate, a.assay_result_pct, a.qc_status,
       b.batch_status, b.mean_assay_pct AS batch_mean_assay_pct, b.result_count AS batch_result_count,
       b.oos_count AS batch_oos_count, b.oot_count AS batch_oot_count
FROM analysed a JOIN batch_summary b
  ON a.product IS NOT DISTINCT FROM b.product AND a.batch_id IS NOT DISTINCT FROM b.batch_id
 AND a.test_date IS NOT DISTINCT FROM b.test_date
WHERE a.qc_status IN ('OOS', 'OOT')"""

PRODUCT_RATES_SQL = f"""WITH {_analysed_cte()}
SELECT product, count(*) AS total_results,
       count(*) FILTER (WHERE qc_status = 'OOS') AS oos_results,
       CAST((CAST(count(*) FILTER (WHERE qc_status = 'OOS') AS HUGEINT) * 20000 + count(*)) // (count(*) * 2)
            AS DOUBLE) / 100.0 AS oos_rate_pct,
       count(*) FILTER (WHERE qc_status = 'OOT') AS oot_results
FROM analysed GROUP BY product"""

BATCHES_TO_INVESTIGATE_SQL = f"""WITH {_analysed_cte()}
SELECT product, batch_id, test_date, mean_assay_pct, oos_count, oot_count, batch_status
FROM batch_summary WHERE batch_status <> 'PASS' ORDER BY test_date, product, batch_id"""

BATCH_OVER_BATCH_SQL = f"""WITH {_analysed_cte()},
ordered AS (
    SELECT product, batch_id, test_date, mean_assay_pct,
           lag(mean_assay_pct) OVER (PARTITION BY product ORDER BY test_date NULLS LAST, batch_id NULLS LAST)
             AS previous_batch_mean
    FROM batch_summary
)
SELECT *, CASE WHEN isfinite(mean_assay_pct) AND isfinite(previous_batch_mean)
    THEN CAST(round(CAST(mean_assay_pct AS DECIMAL(38,10)) - CAST(previous_batch_mean AS DECIMAL(38,10)), 3) AS DOUBLE)
    ELSE {_round('mean_assay_pct - previous_batch_mean', 3)} END AS change_from_previous
FROM ordered"""


def _signal_sql(key: str) -> str:
    return f"""WITH {_analysed_cte()}
SELECT {key}, count(*) AS result_count,
       {_exact_rounded_mean('assay_result_pct', 3)} AS mean_assay_pct,
       count(*) FILTER (WHERE qc_status IN ('OOS', 'OOT')) AS flagged_results
FROM analysed GROUP BY {key} ORDER BY flagged_results DESC"""


INSTRUMENT_SIGNAL_SQL = _signal_sql("instrument_id")
ANALYST_SIGNAL_SQL = _signal_sql("analyst_id")

INSTRUMENT_PRODUCT_SIGNAL_SQL = f"""WITH {_analysed_cte()}
SELECT product, instrument_id, count(*) AS result_count,
       {_exact_mean('assay_result_pct')} AS mean_assay_pct,
       count(*) FILTER (WHERE qc_status = 'OOS') AS oos_results,
       count(*) FILTER (WHERE qc_status = 'OOT') AS oot_results,
       100.0 * CAST(count(*) FILTER (WHERE qc_status IN ('OOS', 'OOT')) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS flagged_rate_pct
FROM analysed GROUP BY product, instrument_id"""

STATUS_COUNTS_SQL = f"""WITH {_analysed_cte()}
SELECT qc_status, count(*) AS result_count FROM analysed GROUP BY qc_status ORDER BY result_count DESC"""

PRODUCT_STATUS_COUNTS_SQL = f"""WITH {_analysed_cte()}
SELECT product, qc_status, count(*) AS result_count FROM analysed GROUP BY product, qc_status"""

RUN_TOTALS_SQL = f"""WITH {_analysed_cte()}
SELECT count(*) AS result_count, count(DISTINCT batch_id) AS batch_count FROM analysed"""

RUN_SUMMARY_SQL = f"""WITH {_analysed_cte()}
SELECT qc_status, count(*) AS result_count, CAST(NULL AS BIGINT) AS batch_count FROM analysed GROUP BY qc_status
UNION ALL
SELECT NULL, count(*), count(DISTINCT batch_id) FROM analysed"""

DISTINCT_PRODUCTS_SQL = f"""WITH {_analysed_cte()}
SELECT DISTINCT product FROM analysed WHERE product IS NOT NULL ORDER BY product"""

MONTHLY_PRODUCT_TREND_SQL = f"""WITH {_analysed_cte()}
SELECT product, CAST(date_trunc('month', test_date) AS DATE) AS month, count(*) AS result_count,
       count(DISTINCT batch_id) AS batch_count, {_exact_mean('assay_result_pct')} AS mean_assay_pct,
       count(*) FILTER (WHERE qc_status = 'OOS') AS oos_results,
       count(*) FILTER (WHERE qc_status = 'OOT') AS oot_results
FROM analysed GROUP BY product, month"""

CONTROL_CHART_POINTS_SQL = f"""WITH {_analysed_cte()}
SELECT product, row_number() OVER (PARTITION BY product ORDER BY test_date NULLS LAST, batch_id NULLS LAST,
           replicate NULLS LAST, sample_id NULLS LAST) - 1 AS observation_index,
       sample_id, assay_result_pct, qc_status
FROM analysed WHERE product IS NOT NULL"""

CONTROL_CHART_LINES_SQL = f"""WITH {_analysed_cte()},
firsts AS (
    SELECT product, spec_lower_pct, spec_upper_pct,
           row_number() OVER (PARTITION BY product ORDER BY test_date NULLS LAST, batch_id NULLS LAST,
               replicate NULLS LAST, sample_id NULLS LAST) AS rn
    FROM analysed WHERE product IS NOT NULL
)
SELECT f.product, l.reference_mean, l.control_lower_3sd, l.control_upper_3sd, f.spec_lower_pct, f.spec_upper_pct
FROM firsts f LEFT JOIN limits l ON f.product = l.product WHERE f.rn = 1"""

FILTER_RESULTS_SQL = f"WITH {_analysed_cte()}, {_filters_cte()} SELECT filter_id, {ANALYSED} FROM filter_results"

FILTER_BATCHES_SQL = f"WITH {_analysed_cte()}, {_filters_cte()} SELECT * FROM filter_batches"

FLAGGED_RESULTS_SQL = f"""WITH {_analysed_cte()}, {_filters_cte()}
SELECT filter_id, sample_id, batch_id, product, test_date, assay_result_pct, qc_status
FROM filter_results WHERE qc_status IN ('OOS', 'OOT')"""

BATCHES_FOR_REVIEW_SQL = f"""WITH {_analysed_cte()}, {_filters_cte()}
SELECT * FROM filter_batches WHERE batch_status IN ('OOS', 'OOT')"""

FILTER_KPIS_SQL = f"""WITH {_analysed_cte()}, {_filters_cte()},
r AS (SELECT filter_id, count(*) AS results,
             count(*) FILTER (WHERE qc_status = 'OOS') AS oos_results,
             count(*) FILTER (WHERE qc_status = 'OOT') AS oot_results
      FROM filter_results GROUP BY filter_id),
b AS (SELECT filter_id, count(DISTINCT batch_id) AS batches FROM filter_batches GROUP BY filter_id)
SELECT f.filter_id, COALESCE(r.results, 0) AS results, COALESCE(b.batches, 0) AS batches,
       COALESCE(r.oos_results, 0) AS oos_results, COALESCE(r.oot_results, 0) AS oot_results
FROM review_filters f LEFT JOIN r ON f.filter_id = r.filter_id LEFT JOIN b ON f.filter_id = b.filter_id"""

FILTERED_CHART_POINTS_SQL = f"""WITH {_analysed_cte()}, {_filters_cte()}
SELECT filter_id, product,
       row_number() OVER (PARTITION BY filter_id, product ORDER BY test_date NULLS LAST, batch_id NULLS LAST,
           replicate NULLS LAST, sample_id NULLS LAST) - 1 AS observation_index,
       sample_id, assay_result_pct, qc_status
FROM filter_results WHERE product IS NOT NULL"""

CHECK_NOT_EMPTY_SQL = """
SELECT count(*) AS row_count, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM assay_results"""

CHECK_UNIQUE_KEY_SQL = """
SELECT count(*) FILTER (WHERE sample_id IS NULL) AS null_keys,
       count(sample_id) - count(DISTINCT sample_id) AS repeated_keys,
       count(*) FILTER (WHERE sample_id IS NULL) + count(sample_id) - count(DISTINCT sample_id) AS violations
FROM assay_results"""

DUPLICATE_SAMPLE_IDS_SQL = f"""
SELECT sample_id, sum(copies) AS row_count, count(*) AS version_count
FROM (SELECT {REQUIRED}, count(*) AS copies FROM assay_results WHERE sample_id IS NOT NULL GROUP BY ALL) d
GROUP BY sample_id HAVING sum(copies) > 1"""

CHECK_VALID_VALUES_SQL = """
SELECT 'test_date' AS column_name, count(*) FILTER (WHERE test_date IS NULL) AS invalid_count FROM assay_results
UNION ALL SELECT 'replicate', count(*) FILTER (WHERE replicate IS NULL OR isnan(replicate)) FROM assay_results
UNION ALL SELECT 'assay_result_pct', count(*) FILTER (WHERE assay_result_pct IS NULL OR isnan(assay_result_pct))
    FROM assay_results
UNION ALL SELECT 'spec_lower_pct', count(*) FILTER (WHERE spec_lower_pct IS NULL OR isnan(spec_lower_pct))
    FROM assay_results
UNION ALL SELECT 'spec_upper_pct', count(*) FILTER (WHERE spec_upper_pct IS NULL OR isnan(spec_upper_pct))
    FROM assay_results"""

CHECK_SPEC_ORDER_SQL = """
SELECT count(*) FILTER (WHERE spec_lower_pct IS NOT NULL AND NOT isnan(spec_lower_pct)
    AND spec_upper_pct IS NOT NULL AND NOT isnan(spec_upper_pct) AND spec_lower_pct >= spec_upper_pct) AS violations
FROM assay_results"""

CHECK_REPLICATE_RANGE_SQL = """
SELECT count(*) FILTER (WHERE replicate IS NULL OR isnan(replicate) OR replicate < 1 OR replicate > 20) AS violations
FROM assay_results"""

SPLIT_BATCHES_SQL = f"""WITH {_accepted_cte()}
SELECT product, batch_id, count(DISTINCT test_date) AS date_count, min(test_date) AS first_test_date,
       max(test_date) AS last_test_date, count(*) AS result_count
FROM accepted WHERE product IS NOT NULL AND batch_id IS NOT NULL
GROUP BY product, batch_id HAVING count(DISTINCT test_date) > 1"""

PRODUCT_SPEC_VARIANTS_SQL = f"""WITH {_accepted_cte()},
pairs AS (
    SELECT product, spec_lower_pct, spec_upper_pct, count(*) AS result_count,
           min(test_date) AS first_test_date, max(test_date) AS last_test_date
    FROM accepted WHERE product IS NOT NULL GROUP BY product, spec_lower_pct, spec_upper_pct
)
SELECT * FROM pairs WHERE product IN (SELECT product FROM pairs GROUP BY product HAVING count(*) > 1)"""

_USABLE_APPROVED_CTE = """
latest AS (
    SELECT product, max(limit_version) AS limit_version FROM approved_limits GROUP BY product
),
current_rows AS (
    SELECT a.* FROM approved_limits a JOIN latest l ON a.product = l.product AND a.limit_version = l.limit_version
),
usable AS (
    SELECT product, any_value(limit_version) AS limit_version, any_value(control_lower_pct) AS control_lower_pct,
           any_value(control_upper_pct) AS control_upper_pct
    FROM current_rows GROUP BY product HAVING count(*) = 1
)"""

APPROVED_LIMITS_CHECK_SQL = f"""WITH {_USABLE_APPROVED_CTE}
SELECT product, any_value(limit_version) AS limit_version, count(*) AS row_count
FROM current_rows GROUP BY product HAVING count(*) > 1"""

APPROVED_LIMIT_CLASSIFICATION_SQL = f"""WITH {_accepted_cte()}, {_USABLE_APPROVED_CTE}
SELECT a.sample_id, a.product, a.batch_id, a.test_date, a.assay_result_pct, a.spec_lower_pct, a.spec_upper_pct,
       u.limit_version, u.control_lower_pct, u.control_upper_pct,
       {_flags('u.control_lower_pct', 'u.control_upper_pct')}
FROM accepted a LEFT JOIN usable u ON a.product = u.product"""

FITTED_VS_APPROVED_LIMITS_SQL = f"""WITH {_accepted_cte()}, {_limits_cte()}, {_USABLE_APPROVED_CTE},
products AS (SELECT product FROM limits UNION SELECT product FROM approved_limits)
SELECT p.product, l.control_lower_3sd AS fitted_lower, l.control_upper_3sd AS fitted_upper,
       u.control_lower_pct AS approved_lower, u.control_upper_pct AS approved_upper, u.limit_version,
       CASE WHEN l.control_lower_3sd IS NULL OR l.control_upper_3sd IS NULL
              OR u.control_lower_pct IS NULL OR u.control_upper_pct IS NULL THEN NULL
            ELSE l.control_lower_3sd >= u.control_lower_pct AND l.control_upper_3sd <= u.control_upper_pct
       END AS within_approved
FROM products p LEFT JOIN limits l ON p.product = l.product LEFT JOIN usable u ON p.product = u.product"""

HOLDOUT_LIMITS_CLASSIFICATION_SQL = f"""WITH {_accepted_cte()},
{_limits_cte(name='early', where="test_date < TIMESTAMP '2025-01-01 00:00:00'")}
SELECT a.sample_id, a.product, a.test_date, a.assay_result_pct, e.reference_n, e.control_lower_3sd,
       e.control_upper_3sd, {_flags('e.control_lower_3sd', 'e.control_upper_3sd')}
FROM accepted a LEFT JOIN early e ON a.product = e.product
WHERE a.test_date >= TIMESTAMP '2025-01-01 00:00:00'"""

_LATEST_CORRECTIONS_CTE = """
latest_corrections AS (
    SELECT sample_id, arg_max(corrected_result_pct, (corrected_at, correction_id)) AS corrected_result_pct,
           arg_max(correction_id, (corrected_at, correction_id)) AS correction_id
    FROM result_corrections WHERE corrected_result_pct IS NOT NULL AND sample_id IS NOT NULL
    GROUP BY sample_id
)"""

KEYED_OVERRIDES_SQL = f"""WITH {_LATEST_CORRECTIONS_CTE}
SELECT r.* REPLACE (COALESCE(c.corrected_result_pct, r.assay_result_pct) AS assay_result_pct)
FROM assay_results r LEFT JOIN latest_corrections c ON r.sample_id = c.sample_id"""

CORRECTED_ANALYSIS_SQL = (
    f"WITH overridden AS ({KEYED_OVERRIDES_SQL}), {_analysed_cte('overridden')} SELECT {ANALYSED} FROM analysed"
)

APPLY_RESULT_CORRECTIONS_SQL = f"""WITH {_analysed_cte()}, {_LATEST_CORRECTIONS_CTE},
corrected AS (
    SELECT a.* EXCLUDE (is_oos, is_oot, qc_status) REPLACE (COALESCE(c.corrected_result_pct, a.assay_result_pct)
               AS assay_result_pct),
           a.assay_result_pct AS original_result_pct, c.correction_id
    FROM analysed a LEFT JOIN latest_corrections c ON a.sample_id = c.sample_id
)
SELECT {REQUIRED}, reference_mean, reference_sd, reference_n, control_lower_3sd, control_upper_3sd,
       {_flags('control_lower_3sd', 'control_upper_3sd')}, original_result_pct, correction_id
FROM corrected"""

REANALYSE_PUBLISHED_SQL = ANALYSED_RESULTS_SQL

SAMPLING_PLAN_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY product) - 1 AS p FROM products
)
SELECT product, product || '-' || lpad(CAST(b AS VARCHAR), 3, '0') AS batch_id,
       'S-' || CAST(p + 1 AS VARCHAR) || lpad(CAST(b AS VARCHAR), 3, '0') || '-' || CAST(r AS VARCHAR) AS sample_id,
       TIMESTAMP '2025-01-06 00:00:00' + to_days(CAST(3 * (p * 18 + b) AS INTEGER)) AS test_date,
       CAST(r AS DOUBLE) AS replicate, spec_lower_pct, spec_upper_pct
FROM numbered, range(1, 19) AS t1(b), range(1, 1 + replicates) AS t2(r)"""

EXPORT_MISSING_COLUMNS_SQL = """
WITH headers AS (
    SELECT export_id, string_split(line, ',') AS header FROM lab_export_lines WHERE line_no = 0
),
missing AS (
    SELECT export_id, list_sort(list_filter(['analyst_id', 'assay_result_pct', 'batch_id', 'instrument_id',
        'product', 'replicate', 'sample_id', 'spec_lower_pct', 'spec_upper_pct', 'test_date'],
        lambda x: NOT list_contains(header, x))) AS missing_columns
    FROM headers
)
SELECT export_id, len(missing_columns) AS missing_count, missing_columns FROM missing WHERE len(missing_columns) > 0"""

QC_ANALYSIS_RUN_SQL = RUN_SUMMARY_SQL
INCREMENTAL_QC_REFRESH_SQL = RUN_SUMMARY_SQL

PUBLISH_QC_TABLES_SQL = f"""WITH {_analysed_cte()}
SELECT 'raw_results' AS table_name, count(*) AS row_count FROM accepted
UNION ALL SELECT 'analysed_results', count(*) FROM analysed
UNION ALL SELECT 'batch_summary', count(*) FROM batch_summary
UNION ALL SELECT 'product_control_limits', count(*) FROM limits"""

SQL_REPORT_VIEWS_SQL = PUBLISH_QC_TABLES_SQL.replace("table_name", "view_name")

CSV_RESULT_EXPORTS_SQL = f"""WITH {_analysed_cte()}
SELECT 'analysed_results' AS export_name, count(*) AS row_count FROM analysed
UNION ALL SELECT 'batch_summary', count(*) FROM batch_summary"""

FILTERED_EXPORT_SQL = f"""WITH {_analysed_cte()}, {_filters_cte()}
SELECT f.filter_id, count(r.sample_id) AS exported_rows
FROM review_filters f LEFT JOIN filter_results r ON f.filter_id = r.filter_id GROUP BY f.filter_id"""

REVIEW_DASHBOARD_REFRESH_SQL = FILTER_KPIS_SQL

STREAM_CLASSIFY_RESULTS_SQL = APPROVED_LIMIT_CLASSIFICATION_SQL

STREAM_BATCH_STATUS_SQL = f"""WITH classified AS ({APPROVED_LIMIT_CLASSIFICATION_SQL})
SELECT product, batch_id, test_date, count(*) AS result_count,
       count(*) FILTER (WHERE is_oos) AS oos_count, count(*) FILTER (WHERE is_oot) AS oot_count,
       CASE WHEN count(*) FILTER (WHERE is_oos) > 0 THEN 'OOS'
            WHEN count(*) FILTER (WHERE is_oot) > 0 THEN 'OOT' ELSE 'PASS' END AS batch_status
FROM classified GROUP BY product, batch_id, test_date"""

STREAM_STATUS_COUNTS_SQL = f"""WITH classified AS ({APPROVED_LIMIT_CLASSIFICATION_SQL})
SELECT product, qc_status, count(*) AS result_count FROM classified GROUP BY product, qc_status"""

STRICT_VALIDATION_SQL = """
WITH checks AS (
    SELECT 1 AS check_order, 'required_columns' AS check_name, CAST(0 AS BIGINT) AS violations
    UNION ALL SELECT 2, 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM assay_results
    UNION ALL SELECT 3, 'unique_key', count(*) FILTER (WHERE sample_id IS NULL) + count(sample_id)
        - count(DISTINCT sample_id) FROM assay_results
    UNION ALL SELECT 4, 'valid_values', count(*) FILTER (WHERE test_date IS NULL
        OR replicate IS NULL OR isnan(replicate) OR assay_result_pct IS NULL OR isnan(assay_result_pct)
        OR spec_lower_pct IS NULL OR isnan(spec_lower_pct) OR spec_upper_pct IS NULL OR isnan(spec_upper_pct))
        FROM assay_results
    UNION ALL SELECT 5, 'spec_order', count(*) FILTER (WHERE spec_lower_pct IS NOT NULL AND NOT isnan(spec_lower_pct)
        AND spec_upper_pct IS NOT NULL AND NOT isnan(spec_upper_pct) AND spec_lower_pct >= spec_upper_pct)
        FROM assay_results
    UNION ALL SELECT 6, 'replicate_range', count(*) FILTER (WHERE replicate IS NULL OR isnan(replicate)
        OR replicate < 1 OR replicate > 20) FROM assay_results
    UNION ALL SELECT 7, 'baseline_size', count(*) FILTER (WHERE n_in_spec = 1) FROM (
        SELECT product, count(*) FILTER (WHERE (isfinite(assay_result_pct) AND assay_result_pct BETWEEN spec_lower_pct AND spec_upper_pct)) AS n_in_spec
        FROM assay_results WHERE product IS NOT NULL GROUP BY product)
)
SELECT check_order, check_name, violations, violations = 0 AS passed,
       check_order = (SELECT min(check_order) FROM checks WHERE violations > 0) IS TRUE AS first_failure
FROM checks"""


def _lab_field(name: str) -> str:
    pos = f"list_position(h.header, '{name}')"
    raw = f"CASE WHEN {pos} IS NOT NULL AND {pos} <= len(r.fields) THEN r.fields[{pos}] END"
    return f"(CASE WHEN {raw} IN ('', 'NA', 'null', 'None') THEN NULL ELSE {raw} END)"


def _lab_number(name: str) -> str:
    v = _lab_field(name)
    pattern = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return f"(CASE WHEN regexp_matches({v}, '{pattern}') THEN TRY_CAST(trim({v}) AS DOUBLE) END)"


def _lab_date(name: str) -> str:
    v = _lab_field(name)
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
    return f"(CASE WHEN regexp_matches({v}, '{pattern}') THEN TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) END)"


LAB_EXPORT_INGEST_SQL = f"""
WITH h AS (
    SELECT export_id, string_split(line, ',') AS header FROM lab_export_lines WHERE line_no = 0
),
r AS (
    SELECT export_id, line_no,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM lab_export_lines WHERE line_no > 0
)
SELECT r.export_id, r.line_no,
       {_lab_field('sample_id')} AS sample_id, {_lab_field('batch_id')} AS batch_id,
       {_lab_field('product')} AS product, {_lab_date('test_date')} AS test_date,
       {_lab_number('replicate')} AS replicate, {_lab_number('assay_result_pct')} AS assay_result_pct,
       {_lab_number('spec_lower_pct')} AS spec_lower_pct, {_lab_number('spec_upper_pct')} AS spec_upper_pct,
       {_lab_field('analyst_id')} AS analyst_id, {_lab_field('instrument_id')} AS instrument_id
FROM r LEFT JOIN h ON r.export_id = h.export_id"""

LAB_EXPORT_VALIDATION_SQL = f"""
WITH ingested AS ({LAB_EXPORT_INGEST_SQL}),
h AS (
    SELECT export_id, list_sort(list_filter(['analyst_id', 'assay_result_pct', 'batch_id', 'instrument_id',
        'product', 'replicate', 'sample_id', 'spec_lower_pct', 'spec_upper_pct', 'test_date'],
        lambda x: NOT list_contains(string_split(line, ','), x))) AS missing_columns
    FROM lab_export_lines WHERE line_no = 0
),
c AS (
    SELECT export_id, count(*) AS record_count,
           count(*) FILTER (WHERE sample_id IS NULL) AS null_keys,
           count(sample_id) - count(DISTINCT sample_id) AS repeated_keys,
           count(*) FILTER (WHERE test_date IS NULL OR replicate IS NULL OR assay_result_pct IS NULL
                            OR spec_lower_pct IS NULL OR spec_upper_pct IS NULL) AS invalid_values,
           count(*) FILTER (WHERE spec_lower_pct >= spec_upper_pct) AS spec_order,
           count(*) FILTER (WHERE replicate < 1 OR replicate > 20) AS replicate_range
    FROM ingested GROUP BY export_id
)
SELECT h.export_id, COALESCE(record_count, 0) AS record_count, missing_columns,
       COALESCE(null_keys, 0) AS null_keys, COALESCE(repeated_keys, 0) AS repeated_keys,
       COALESCE(invalid_values, 0) AS invalid_values, COALESCE(spec_order, 0) AS spec_order,
       COALESCE(replicate_range, 0) AS replicate_range,
       len(missing_columns) = 0 AND COALESCE(null_keys, 0) = 0 AND COALESCE(repeated_keys, 0) = 0
         AND COALESCE(invalid_values, 0) = 0 AND COALESCE(spec_order, 0) = 0
         AND COALESCE(replicate_range, 0) = 0 AS accepted
FROM h LEFT JOIN c ON h.export_id = c.export_id"""

LAB_EXPORT_ANALYSIS_SQL = (
    f"WITH ingested AS ({LAB_EXPORT_INGEST_SQL}), {_analysed_cte('ingested')} SELECT {ANALYSED} FROM analysed"
)

INSTRUMENT_BIAS_SQL = f"""WITH {_analysed_cte()},
g AS (
    SELECT product, instrument_id, count(*) AS result_count,
           {_exact_mean('assay_result_pct')} AS mean_assay_pct,
           max(reference_mean) AS reference_mean, max(reference_sd) AS reference_sd
    FROM analysed
    WHERE product IS NOT NULL AND reference_sd IS NOT NULL AND isfinite(assay_result_pct)
    GROUP BY product, instrument_id
)
SELECT product, instrument_id, result_count, mean_assay_pct, reference_mean,
       mean_assay_pct - reference_mean AS bias_pct,
       CASE WHEN reference_sd / sqrt(CAST(result_count AS DOUBLE)) > 0
            THEN (mean_assay_pct - reference_mean) / (reference_sd / sqrt(CAST(result_count AS DOUBLE))) END AS bias_se
FROM g"""

CONTROL_LIMIT_DRIFT_SQL = f"""WITH {_accepted_cte()}, {_limits_cte()},
q AS (
    SELECT product, CAST(date_trunc('quarter', test_date) AS DATE) AS quarter, count(*) AS quarter_n,
           {_exact_mean('assay_result_pct')} AS quarter_mean, {_exact_sd('assay_result_pct')} AS quarter_sd
    FROM accepted
    WHERE product IS NOT NULL AND (isfinite(assay_result_pct) AND assay_result_pct BETWEEN spec_lower_pct AND spec_upper_pct)
    GROUP BY product, quarter
)
SELECT q.*, l.reference_mean AS overall_mean, l.reference_sd AS overall_sd,
       CASE WHEN l.reference_sd > 0 THEN (q.quarter_mean - l.reference_mean) / l.reference_sd END AS mean_shift_sd,
       CASE WHEN l.reference_sd > 0 THEN q.quarter_sd / l.reference_sd END AS sd_ratio
FROM q LEFT JOIN limits l ON q.product = l.product"""

RECORD_RECONCILIATION_SQL = f"""WITH analysed AS ({ANALYSED_RESULTS_SQL}), quarantined AS ({QUARANTINED_RESULTS_SQL})
SELECT (SELECT count(*) FROM assay_results) AS delivered_rows, (SELECT count(*) FROM quarantined) AS quarantined_rows,
       (SELECT count(*) FROM assay_results WHERE sample_id IN (SELECT sample_id FROM analysed)) - count(*) AS repeated_rows,
       count(*) AS analysed_rows, count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE batch_id IS NULL) AS null_batch,
       count(*) FILTER (WHERE product IS NOT NULL AND control_lower_3sd IS NULL) AS no_limits
FROM analysed"""

SUSTAINED_SHIFTS_SQL = f"""WITH batches AS ({BATCH_SUMMARY_SQL}), limits AS ({PRODUCT_CONTROL_LIMITS_SQL}),
numbered AS (
    SELECT b.*, b.mean_assay_pct - l.reference_mean AS shift,
           row_number() OVER (PARTITION BY b.product ORDER BY b.test_date NULLS LAST, b.batch_id NULLS LAST) AS n
    FROM batches b JOIN limits l ON b.product = l.product
),
sided AS (
    SELECT *, CASE WHEN isnan(shift) THEN NULL WHEN shift > 0.000001 THEN 'above' WHEN shift < -0.000001 THEN 'below' END AS side
    FROM numbered
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY product, side ORDER BY n) AS run FROM sided WHERE side IS NOT NULL
)
SELECT product, first(test_date ORDER BY n) AS first_test_date, first(batch_id ORDER BY n) AS first_batch_id,
       last(test_date ORDER BY n) AS last_test_date, last(batch_id ORDER BY n) AS last_batch_id, side,
       count(*) AS batch_rows, avg(shift) AS mean_shift_pct
FROM runs GROUP BY product, side, run HAVING count(*) >= 8"""

_EARLIER_ROWS = "(SELECT * FROM assay_results WHERE loaded_at < TIMESTAMP '2025-01-01 00:00:00')"
RELABELLED_RESULTS_SQL = f"""WITH earlier AS ({ANALYSED_RESULTS_SQL.replace("assay_results", _EARLIER_ROWS)}), present AS ({ANALYSED_RESULTS_SQL})
SELECT e.sample_id, e.product, e.assay_result_pct, e.qc_status AS earlier_status, p.qc_status AS present_status,
       e.control_lower_3sd AS earlier_lower, e.control_upper_3sd AS earlier_upper,
       p.control_lower_3sd AS present_lower, p.control_upper_3sd AS present_upper
FROM earlier e LEFT JOIN present p ON e.sample_id = p.sample_id
WHERE e.qc_status IS DISTINCT FROM p.qc_status"""

CORRECTION_AUDIT_SQL = f"""WITH analysed AS ({ANALYSED_RESULTS_SQL}), corrected AS ({APPLY_RESULT_CORRECTIONS_SQL})
SELECT c.correction_id, c.sample_id, c.corrected_at, c.corrected_result_pct,
       CASE WHEN c.corrected_result_pct IS NULL THEN 'no_value'
            WHEN NOT EXISTS (SELECT 1 FROM assay_results r WHERE r.sample_id = c.sample_id) THEN 'unknown_sample'
            WHEN a.sample_id IS NULL THEN 'not_analysed'
            WHEN EXISTS (SELECT 1 FROM result_corrections l WHERE l.sample_id = c.sample_id AND l.corrected_result_pct IS NOT NULL
                         AND (l.corrected_at, l.correction_id) > (c.corrected_at, c.correction_id)) THEN 'superseded'
            ELSE 'applied' END AS outcome,
       a.assay_result_pct AS original_result_pct, a.qc_status AS original_status, n.qc_status AS corrected_status
FROM result_corrections c
LEFT JOIN analysed a ON a.sample_id = c.sample_id
LEFT JOIN corrected n ON n.sample_id = c.sample_id AND n.correction_id = c.correction_id"""

ANNUAL_PRODUCT_REVIEW_SQL = f"""WITH corrected AS ({CORRECTED_ANALYSIS_SQL}),
finite_results AS (
    SELECT *, CASE WHEN isfinite(assay_result_pct) THEN assay_result_pct END AS finite,
           CASE WHEN abs(assay_result_pct) < 1e6 THEN assay_result_pct END AS small
    FROM corrected
),
years AS (
    SELECT product, year(test_date) AS year, count(*) AS result_count, count(DISTINCT batch_id) AS batch_count,
           count(*) FILTER (WHERE qc_status = 'OOS') AS oos_results, count(*) FILTER (WHERE qc_status = 'OOT') AS oot_results,
           count(*) FILTER (WHERE sample_id IN (SELECT sample_id FROM result_corrections WHERE corrected_result_pct IS NOT NULL))
               AS corrected_results,
           {_exact_mean("finite")} AS mean_assay_pct,
           CASE WHEN count(small) < count(finite) THEN stddev_samp(finite) ELSE {_exact_sd("small")} END AS sd_assay_pct,
           count(DISTINCT finite) AS different
    FROM finite_results WHERE product IS NOT NULL GROUP BY ALL
)
SELECT y.* EXCLUDE (different), p.product_name,
       CASE WHEN different > 1 AND p.product IS NOT NULL
            THEN least(p.spec_upper_pct - mean_assay_pct, mean_assay_pct - p.spec_lower_pct) / (3 * sd_assay_pct) END AS ppk
FROM years y LEFT JOIN products p ON p.product = y.product"""

CONTRACT_LAB_COMPARISON_SQL = f"""WITH own AS ({PRODUCT_CONTROL_LIMITS_SQL}), results AS ({LAB_EXPORT_ANALYSIS_SQL}),
lab AS (
    SELECT DISTINCT product, reference_n, reference_mean, reference_sd FROM results WHERE reference_mean IS NOT NULL
)
SELECT o.product, o.reference_n AS own_n, o.reference_mean AS own_mean, o.reference_sd AS own_sd,
       l.reference_n AS lab_n, l.reference_mean AS lab_mean, l.reference_sd AS lab_sd,
       l.reference_mean - o.reference_mean AS difference_pct,
       (l.reference_mean - o.reference_mean)
           / nullif(sqrt(o.reference_sd ** 2 / o.reference_n + l.reference_sd ** 2 / l.reference_n), 0) AS difference_se,
       (SELECT count(*) FROM results r WHERE r.product = o.product AND r.qc_status <> 'OOS'
        AND NOT r.assay_result_pct BETWEEN o.control_lower_3sd AND o.control_upper_3sd) AS lab_outside_own
FROM own o JOIN lab l ON l.product = o.product WHERE o.reference_mean IS NOT NULL"""

VARIANCE_COMPONENTS_SQL = f"""WITH baseline AS (
    SELECT * FROM ({IN_SPEC_ROWS_SQL}) WHERE product IS NOT NULL AND batch_id IS NOT NULL
),
placed AS (
    SELECT product, batch_id, assay_result_pct AS x, avg(assay_result_pct) OVER (PARTITION BY product, batch_id) AS batch_mean,
           avg(assay_result_pct) OVER (PARTITION BY product) AS product_mean,
           count(*) OVER (PARTITION BY product, batch_id) AS n
    FROM baseline
),
sums AS (
    SELECT product, count(*) AS total, count(DISTINCT batch_id) AS k, sum((x - batch_mean) ** 2) AS within_sum,
           sum((batch_mean - product_mean) ** 2) AS between_sum, sum(n) AS squares, min(x) < max(x) AS differ
    FROM placed GROUP BY product
),
parts AS (
    SELECT *, CASE WHEN total > k THEN within_sum / (total - k) END AS w,
           CASE WHEN total > k AND k > 1 THEN greatest(0, (between_sum / (k - 1) - within_sum / (total - k))
                / ((total - squares / total) / (k - 1))) END AS b
    FROM sums
)
SELECT product, total AS result_count, k AS batch_count, round(sqrt(w), 6) AS within_sd, round(sqrt(b), 6) AS between_sd,
       CASE WHEN differ THEN round(100 * b / (b + w), 6) END AS between_share_pct
FROM parts"""

BATCH_RELEASE_CHECK_SQL = f"""WITH corrected AS ({CORRECTED_ANALYSIS_SQL}),
rejected AS (
    WITH assay_results AS ({KEYED_OVERRIDES_SQL}) SELECT * FROM ({QUARANTINED_RESULTS_SQL})
),
delivered AS (
    SELECT batch_id, CASE WHEN count(DISTINCT product) = 1 THEN min(product) END AS product
    FROM assay_results WHERE batch_id IS NOT NULL GROUP BY batch_id
),
checked AS (
    SELECT d.batch_id, d.product, (SELECT max(replicates) FROM products p WHERE p.product = d.product) AS planned_replicates,
           (SELECT count(*) FROM corrected c WHERE c.batch_id = d.batch_id) AS accepted_results,
           (SELECT count(*) FROM rejected r WHERE r.batch_id = d.batch_id) AS rejected_rows,
           (SELECT CASE WHEN bool_or(is_oos) THEN 'OOS' WHEN bool_or(is_oot) THEN 'OOT' WHEN count(*) > 0 THEN 'PASS' END
            FROM corrected c WHERE c.batch_id = d.batch_id) AS batch_status
    FROM delivered d
),
counted AS (
    SELECT k.*, planned_replicates - (
               SELECT count(DISTINCT replicate) FROM corrected c
               WHERE c.batch_id = k.batch_id AND replicate = floor(replicate) AND replicate BETWEEN 1 AND planned_replicates
           ) AS missing_replicates
    FROM checked k
)
SELECT batch_id, product, planned_replicates, accepted_results, rejected_rows, missing_replicates, batch_status,
       coalesce(batch_status = 'PASS' AND missing_replicates = 0, false) AS ready
FROM counted"""
