"""Spark-native quality-control analytics for laboratory assay results.

The package validates delivered assay records, fits three-sigma control
limits per product, labels every result PASS, OOT (out of trend) or OOS
(out of specification), rolls labels up to batches and serves reports,
review selections, control-chart tables, exports and streaming views.

Everything is expressed with the DataFrame API so that Catalyst plans the
work and it scales with the cluster.
"""

from qcspark.config import (
    LIMIT_COLUMNS,
    QCConfig,
    REQUIRED_COLUMNS,
    STATUSES,
)

__all__ = ["LIMIT_COLUMNS", "QCConfig", "REQUIRED_COLUMNS", "STATUSES"]
