"""Measure the effect of promotions on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import promo_analysis
from shelfcast.plans.inputs import read_master_with_promos, read_training


def promo_lift_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's promotional lift against per-retailer baselines.

    Only series with both promo and non-promo weeks are included. `baseline_units` is what the promo weeks would
    have sold at each series' non-promo mean, and `lift_ratio` is `promo_units` divided by `baseline_units`.
    """
    return promo_analysis.promotion_lift(read_master_with_promos(spark, data_dir))


def post_promo_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales lift during a promotion and the dip in the following three weeks.

    Returns one row per combination of the four promotion flags in the training table. `recent_ratio` is the
    ratio of units to the preceding 12-week rolling means, so a value below 1 indicates a dip.
    """
    return promo_analysis.promotion_patterns(read_training(spark, data_dir))


def discount_response_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price sensitivity by regressing log units on discount.

    A `slope` of 2 means that 10 more percentage points of discount raise sales by about 20%. Each retailer has
    its own intercept. The slope is null if the SKU's discount never varied within any retailer.
    """
    return promo_analysis.discount_slopes(read_master_with_promos(spark, data_dir))
