"""One analysis of delivered results: accept, fit limits once, label and
roll up.  Every output of a run uses the same fitted limits."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from qcspark.config import DEFAULT_CONFIG, QCConfig
from qcspark.operators.batches import batch_summary
from qcspark.operators.classify import analysed_results, strip_derived
from qcspark.operators.limits import product_control_limits
from qcspark.operators.validation import accepted_results, conflicting_samples, quarantined_results
from qcspark.session import checkpoint_dir

# Tables written by this process: (application, name) -> path.
_written: dict[tuple[str, str], str] = {}


def reliable_checkpoint(spark: SparkSession):
    """Function that cuts a DataFrame's lineage by writing it as a Parquet
    table under the session's shared checkpoint folder and reading it back.
    Spark knows the size of such a table in bytes and broadcasts it in a join
    only while it is small.

    Unlike an RDD checkpoint, the plan runs once, and the columnar copy is
    read back with column pruning and filter pushdown.  The function takes
    options of the Parquet writer too."""
    root = checkpoint_dir(spark).rstrip("/")

    def materialize(df: DataFrame, **options: str | int) -> DataFrame:
        path = f"{root}/tables/{uuid.uuid4().hex}"
        df.write.options(**options).parquet(path)
        return df.sparkSession.read.parquet(path)

    return materialize


def written_once(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that build gives, written at its first use in this
    application and read by every later one.  name must change whenever the
    result would."""
    key = (spark.sparkContext.applicationId, name)
    if key not in _written:
        path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
        build().write.parquet(path)
        _written[key] = path
    return spark.read.parquet(_written[key])


@dataclass
class Analysis:
    delivered: DataFrame
    accepted: DataFrame
    limits: DataFrame
    analysed: DataFrame
    batches: DataFrame
    config: QCConfig

    @property
    def quarantined(self) -> DataFrame:
        conflicts = reliable_checkpoint(self.delivered.sparkSession)(conflicting_samples(self.delivered))
        return quarantined_results(self.delivered, self.config, conflicts)


def analyse(delivered: DataFrame, cfg: QCConfig = DEFAULT_CONFIG, materialize: bool = True,
            accepted: DataFrame | None = None, limits: DataFrame | None = None) -> Analysis:
    """Run the analysis of delivered results.  accepted and limits may be
    given when they are known already.

    delivered: rows with at least the ten required columns; derived columns
    of an earlier analysis are ignored, so re-analysis is idempotent."""
    delivered = strip_derived(delivered)
    if accepted is None:
        ckpt = reliable_checkpoint(delivered.sparkSession) if materialize else None
        accepted = accepted_results(delivered, cfg, ckpt)
        if materialize:
            # Accepted rows feed both the limits and the labelled rows;
            # materialising them once avoids a second per-sample shuffle
            # and pins the exact rows every output of the run sees.
            accepted = ckpt(accepted)
    if limits is None:
        limits = product_control_limits(accepted, cfg)
        if materialize:  # every output of a run uses the very same values
            limits = reliable_checkpoint(delivered.sparkSession)(limits)
    analysed = analysed_results(accepted, limits, cfg.keep_unmatched)
    batches = batch_summary(analysed, cfg)
    return Analysis(delivered, accepted, limits, analysed, batches, cfg)
