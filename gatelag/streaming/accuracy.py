"""Monitor the live late-arrival model by comparing its scores with the landings reported so far.

Scores and arrival reports are stored separately, so they can arrive in either order. Each micro-batch recomputes
only the departure dates of the legs it contains, regardless of how old those dates are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import LANDED
from gatelag.functions.delays import delay_label
from gatelag.operators.classification_metrics import calibration_bins, exact_auc
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.sources.tables import read_flights
from gatelag.sources.versioned import VersionedTable, day_partition
from gatelag.streaming.arrivals import ArrivalBook
from gatelag.streaming.replays import SeenLegs
from gatelag.streaming.running import (
    AVAILABLE_NOW,
    StreamOptions,
    read_feed,
    run_foreach_batch,
)
from gatelag.streaming.scoring import LegScorer, save_forest_once
from gatelag.workspace import materialize, new_scratch_path

_DAY_KEYS = ["dep_date"]
_DAILY_SCHEMA = (
    "dep_date date, n_legs bigint, n_scored bigint, n_judged bigint, late_share double, mean_score double, "
    "brier double, auc double, calibration_error double"
)
_BIN_SCHEMA = (
    "dep_date date, bin_no int, n_rows bigint, mean_score double, late_share double"
)


class AccuracyMonitor:
    """Maintains the ``daily`` and ``bins`` metric tables under ``store``, alongside their input scores and arrivals."""

    def __init__(self, spark: SparkSession, store: str, model_dir: str):
        self._store = store
        self._scorer = LegScorer(spark, store, lambda: model_dir)
        self._arrivals = ArrivalBook(spark, store)
        self.daily = VersionedTable(
            spark, f"{store}/daily", _DAILY_SCHEMA, day_partition("dep_date")
        )
        self.bins = VersionedTable(
            spark, f"{store}/calibration", _BIN_SCHEMA, day_partition("dep_date")
        )

    def run(
        self,
        departures: DataFrame,
        reports: DataFrame,
        options: StreamOptions = AVAILABLE_NOW,
    ) -> DataFrame:
        """Process the departure and arrival report streams, and return the daily metrics table."""
        seen_legs = SeenLegs(departures, f"{self._store}/seen_legs/accuracy")

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            is_report = F.col("report_id").isNotNull()
            seen_legs.pass_on_new(
                messages.filter(~is_report).select(departures.columns),
                batch_id,
                self._scorer.apply,
            )
            self._arrivals.apply(
                messages.filter(is_report).select(reports.columns), batch_id
            )
            affected_scores = self._scorer.table.read(
                keys=broadcast_if_small(messages.select("leg_id").distinct())
            )
            self._revise(self._scorer.table.partitions_of(affected_scores), batch_id)

        run_foreach_batch(
            departures.unionByName(reports, allowMissingColumns=True),
            process_batch,
            self._store,
            "accuracy",
            options,
        )
        return self.daily.read()

    def _revise(self, days: set[int], batch_id: int) -> None:
        scores = self._scorer.table.read(days)
        landings = drop_null_or_nan_rows(
            self._arrivals.current(scores).filter(F.col("outcome") == LANDED),
            ["arr_delay"],
        )
        score_and_label = F.col("probability").alias("score"), delay_label(
            F.col("arr_del15")
        ).alias("label")
        labelled_scores = materialize(
            scores.filter("is_scored")
            .join(landings, "leg_id")
            .select(*_DAY_KEYS, *score_and_label)
        )
        bins = materialize(calibration_bins(labelled_scores, _DAY_KEYS))
        self.bins.replace(bins, days, batch_id)

        n_rows = F.col("n_rows")
        bin_metrics = {
            name: F.col(name) for name in ("late_share", "mean_score", "brier")
        }
        bin_metrics["calibration_error"] = F.abs(
            F.col("mean_score") - F.col("late_share")
        )
        weighted_means = [
            (F.sum(n_rows * metric) / F.sum(n_rows)).alias(name)
            for name, metric in bin_metrics.items()
        ]
        daily_metrics = bins.groupBy(*_DAY_KEYS).agg(
            F.sum(n_rows).alias("n_judged"), *weighted_means
        )
        leg_counts = scores.groupBy(*_DAY_KEYS).agg(
            F.count("*").alias("n_legs"), F.count_if("is_scored").alias("n_scored")
        )
        daily = null_safe_join(
            leg_counts,
            null_safe_join(
                daily_metrics, exact_auc(labelled_scores, _DAY_KEYS), _DAY_KEYS
            ),
            _DAY_KEYS,
            "left",
        )
        self.daily.replace(daily.fillna({"n_judged": 0}), days, batch_id)


def live_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the ROC AUC and calibration of the streamed scores for landed legs, per departure date."""
    store = store or new_scratch_path(spark, "stream")
    monitor = AccuracyMonitor(
        spark, store, save_forest_once(read_flights(spark, data_dir), store)
    )
    departures, reports = (
        read_feed(spark, data_dir, name, options)
        for name in ("departures", "arrival_reports")
    )
    return monitor.run(departures, reports, options)
