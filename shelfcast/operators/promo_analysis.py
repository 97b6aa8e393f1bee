"""Analyze promotion coverage, overlaps and sales lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.measures import log_target, sum_where
from shelfcast.operators.feeds import filter_dated_rows
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import get_date_range
from shelfcast.operators.promotions import (
    SPAN_KEY,
    attribute_promotions,
    join_spans,
    build_promo_spans,
    usable,
)
from shelfcast.schemas import PROMO_LAGS, SERIES_KEY
from shelfcast.sources.storage import checkpoint
from shelfcast.sources.tasks import spread

# Discounts within this tolerance are treated as equal.
_TOLERANCE = 1e-9

# Approximate rows per tile (salt bucket) when joining promotions that share a SKU and start date.
_TILE_ROWS = 256


def aggregate_product_weeks(sales: DataFrame) -> DataFrame:
    """Aggregate row counts and units across retailers by SKU and week, the grain at which promotions apply."""
    return sales.groupBy("sku", "week_end").agg(
        count("*").alias("row_count"), F.sum("units").alias("units")
    )


def super_promotion_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the SKU-weeks covered by at least one promotion whose `super_promo_price` is below its `promo_price`."""
    super_promos = calendar.filter(col("super_promo_price") < col("promo_price"))
    spans = (
        build_promo_spans(super_promos, get_date_range(sales))
        .groupBy(*SPAN_KEY)
        .agg(count("*").alias("promotions"), F.min("super_promo_price").alias("price"))
    )
    # Few weeks qualify, so filter the sales with a semi join before aggregating.
    covered_weeks = aggregate_product_weeks(
        join_spans(sales, spans, "left_semi", spread_by=["row_seq"])
    )
    return (
        join_spans(covered_weeks, spans, "inner")
        .groupBy("sku", "week_end")
        .agg(
            F.sum("promotions").alias("super_promotions"),
            F.min("price").alias("lowest_price"),
            F.max("row_count").alias("row_count"),
            F.max("units").alias("units"),
        )
    )


def find_overlapping_promotions(calendar: DataFrame) -> DataFrame:
    """Find overlapping pairs of usable promotions per SKU, flagging where the later overrides a deeper discount.

    Two promotions overlap if and only if one starts while the other is active. Each promotion is joined
    to the distinct start dates in its range, and only those dates are expanded into promotions, so the cost
    scales with the number of overlaps rather than quadratically with the calendar. Skewed start dates are
    salted into tiles to distribute the expansion across tasks.
    """
    promos = checkpoint(
        usable(calendar).select(
            "promo_seq", "sku", "start_date", "end_date", "discount", "status"
        )
    )
    tile_count = ceil(count("*") / _TILE_ROWS).alias("tiles")
    start_dates = promos.groupBy("sku", col("start_date").alias("overlap_start")).agg(
        tile_count
    )
    spans = build_promo_spans(promos, get_date_range(promos, "start_date"))
    covered_starts = join_spans(
        start_dates, spans.select(*SPAN_KEY).distinct(), "inner", day="overlap_start"
    )

    promotion = struct("promo_seq", "start_date", "end_date", "discount")
    tile_key = ["sku", "overlap_start", "tile"]
    running = lookup_join(
        spans, covered_starts, SPAN_KEY, "inner", spread_by=["promo_seq"]
    ).select(
        "sku",
        "overlap_start",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        promotion.alias("running"),
    )
    by_start = promos.withColumn("overlap_start", col("start_date"))
    starting = lookup_join(
        by_start,
        start_dates,
        ["sku", "overlap_start"],
        "inner",
        spread_by=["promo_seq"],
    ).select(
        "sku",
        "overlap_start",
        pmod(xxhash64("promo_seq"), "tiles").alias("tile"),
        promotion.alias("starting"),
    )

    is_canonical_pair = (col("running.start_date") < col("overlap_start")) | (
        col("running.promo_seq") < col("starting.promo_seq")
    )
    pairs = (
        spread(running, *tile_key).join(starting, tile_key).filter(is_canonical_pair)
    )
    earlier = least("running", "starting")
    later = greatest("running", "starting")
    overrides_deeper_discount = earlier.discount.isNotNull() & coalesce(
        earlier.discount - later.discount > _TOLERANCE, lit(True)
    )
    return pairs.select(
        earlier.promo_seq.alias("earlier_seq"),
        later.promo_seq.alias("later_seq"),
        "sku",
        "overlap_start",
        least("running.end_date", "starting.end_date").alias("overlap_end"),
        earlier.discount.alias("earlier_discount"),
        later.discount.alias("later_discount"),
        overrides_deeper_discount.alias("hides_deeper"),
    )


def promotion_coverage(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the sales rows covered by and attributed to each calendar row, and classify its `outcome`."""
    product_weeks = checkpoint(aggregate_product_weeks(sales))
    date_range = get_date_range(product_weeks)
    spans = build_promo_spans(calendar, date_range).select("promo_seq", *SPAN_KEY)
    rows_per_span = (
        join_spans(product_weeks, spans.select(*SPAN_KEY).distinct(), "inner")
        .groupBy(*SPAN_KEY)
        .agg(F.sum("row_count").alias("row_count"))
    )
    covered = (
        lookup_join(spans, rows_per_span, SPAN_KEY, "inner", spread_by=["promo_seq"])
        .groupBy("promo_seq")
        .agg(F.sum("row_count").alias("covered_rows"))
    )
    attributed = (
        attribute_promotions(product_weeks, calendar, date_range)
        .groupBy("promo_seq")
        .agg(F.sum("row_count").alias("won_rows"), F.sum("units").alias("won_units"))
    )
    sold_skus = product_weeks.select("sku").distinct().withColumn("sold", lit(True))
    outcome = (
        when(col("status") != "usable", "unusable")
        .when(col("sold").isNull(), "unknown_sku")
        .when(col("covered_rows") == 0, "no_week")
        .when(col("won_rows") == 0, "overridden")
        .otherwise("effective")
    )
    count_cols = ["covered_rows", "won_rows", "won_units"]
    return (
        lookup_join(calendar, sold_skus, ["sku"], "left", spread_by=["promo_seq"])
        .join(covered.join(attributed, "promo_seq", "left"), "promo_seq", "left")
        .fillna(0, count_cols)
        .select("promo_seq", *count_cols, outcome.alias("outcome"))
    )


def promotion_lift(flagged_sales: DataFrame) -> DataFrame:
    """Compute lift per SKU: promoted units relative to the same retailers' average non-promoted week."""
    is_promoted = col("promo") == 1
    units = col("units")
    series_stats = (
        filter_dated_rows(flagged_sales)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_promoted).alias("promo_rows"),
            sum_where(is_promoted, units).alias("promo_units"),
            avg(when(~is_promoted, units)).alias("baseline"),
        )
    )
    return (
        series_stats.filter((col("promo_rows") > 0) & col("baseline").isNotNull())
        .groupBy("sku")
        .agg(
            count("*").alias("series_count"),
            F.sum("promo_rows").alias("promo_rows"),
            F.sum("promo_units").alias("promo_units"),
            F.sum(col("promo_rows") * col("baseline")).alias("baseline_units"),
        )
        .withColumn("lift_ratio", try_divide("promo_units", "baseline_units"))
    )


def discount_slopes(flagged_sales: DataFrame) -> DataFrame:
    """Estimate the regression slope of log units on discount per SKU, with retailer fixed effects.

    Demeaning each series removes the fixed effects, so the slope is a ratio of two sums.
    """
    target = log_target(col("units"))
    series_stats = (
        filter_dated_rows(flagged_sales)
        .filter(col("discount").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum("promo").alias("promo_rows"),
            regr_sxx(target, "discount").alias("spread"),
            regr_sxy(target, "discount").alias("response"),
        )
    )
    slope = when(
        F.sum("spread") >= _TOLERANCE, F.round(F.sum("response") / F.sum("spread"), 6)
    )
    return series_stats.groupBy("sku").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("promo_rows").alias("promo_rows"),
        slope.alias("slope"),
    )


def promotion_patterns(training: DataFrame) -> DataFrame:
    """Compare sales with their rolling mean for each combination of current and lagged promotion flags."""
    return training.groupBy("promo", *(f"promo_lag_{lag}" for lag in PROMO_LAGS)).agg(
        count("*").alias("row_count"),
        avg("units").alias("mean_units"),
        avg("discount").alias("mean_discount"),
        try_divide(F.sum("units"), F.sum("rolling_12")).alias("recent_ratio"),
    )
