"""Column roles, labels and tunable constants of the QC analysis."""

from __future__ import annotations

from dataclasses import dataclass

# The ten columns every delivered result record must carry, in output order.
REQUIRED_COLUMNS = (
    "sample_id",
    "batch_id",
    "product",
    "test_date",
    "replicate",
    "assay_result_pct",
    "spec_lower_pct",
    "spec_upper_pct",
    "analyst_id",
    "instrument_id",
)

# Columns validated for presence and parseability, in check order.
VALUE_COLUMNS = (
    "test_date",
    "replicate",
    "assay_result_pct",
    "spec_lower_pct",
    "spec_upper_pct",
)
DOUBLE_VALUE_COLUMNS = VALUE_COLUMNS[1:]

# Per-product limit columns attached to every analysed row.
LIMIT_COLUMNS = (
    "reference_mean",
    "reference_sd",
    "reference_n",
    "control_lower_3sd",
    "control_upper_3sd",
)
FLAG_COLUMNS = ("is_oos", "is_oot", "qc_status")
ANALYSED_COLUMNS = REQUIRED_COLUMNS + LIMIT_COLUMNS + FLAG_COLUMNS

BATCH_KEYS = ("product", "batch_id", "test_date")
BATCH_COLUMNS = BATCH_KEYS + (
    "mean_assay_pct",
    "min_assay_pct",
    "max_assay_pct",
    "result_count",
    "oos_count",
    "oot_count",
    "batch_status",
)

# Labels, from best to worst; the worst label of a batch wins.
PASS, OOT, OOS = "PASS", "OOT", "OOS"
STATUSES = (PASS, OOT, OOS)


@dataclass(frozen=True)
class QCConfig:
    """Tunable parameters of an analysis run.

    sigma_multiplier: width of the control band in standard deviations.
    replicate_min, replicate_max: accepted replicate numbers, inclusive.
    measurement_scale: decimals at which results are recorded.  Sums of
        results that are exact at this scale are taken in decimal
        arithmetic, so means and deviations do not depend on partitioning
        or summation order; other values fall back to floating point.
    keep_unmatched: keep rows of products without fitted limits (the
        default).  False drops them, as an inner join would.
    """

    sigma_multiplier: float = 3.0
    replicate_min: float = 1.0
    replicate_max: float = 20.0
    measurement_scale: int = 3
    keep_unmatched: bool = True


DEFAULT_CONFIG = QCConfig()
