"""Carrier and airport comparisons that account for outliers, sampling error and route mix."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.bootstrap import block_bootstrap
from gatelag.operators.clipping import sigma_clip
from gatelag.operators.effects import fit_additive_effects
from gatelag.operators.quantiles import exact_quantiles
from gatelag.operators.selection import drop_null_rows
from gatelag.sources.tables import read_flights

DELAY_PERCENTILES = (50, 75, 90, 95, 99)
DELAY_FACTORS = ("mkt_carrier", "origin", "dest", "month")


def delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of arrival delay per carrier."""
    probabilities = {
        f"p{percent}": Fraction(percent, 100) for percent in DELAY_PERCENTILES
    }
    percentiles = exact_quantiles(
        read_flights(spark, data_dir), ["mkt_carrier"], "arr_delay", probabilities
    )
    return percentiles.withColumnRenamed("n_values", "n_flights")


def carrier_delay_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each carrier's mean delay, resampling whole days because weather correlates same-day flights."""
    estimates = block_bootstrap(
        read_flights(spark, data_dir), "mkt_carrier", "fl_date", "arr_delay"
    )
    return estimates.withColumnsRenamed(
        {"n_rows": "n_flights", "n_blocks": "n_days", "mean_value": "avg_arr_delay"}
    )


def clipped_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delay per origin after iterative sigma clipping has removed all outliers."""
    clipped = sigma_clip(
        drop_null_rows(read_flights(spark, data_dir), ["origin"]), "origin", "arr_delay"
    )
    return clipped.withColumnsRenamed({"n_rows": "n_flights", "n_passes": "n_rounds"})


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier, origin, destination and month effects in minutes, each controlling for the other three."""
    effects = fit_additive_effects(
        read_flights(spark, data_dir), DELAY_FACTORS, "arr_delay"
    )
    return effects.withColumnRenamed("n_rows", "n_flights")
