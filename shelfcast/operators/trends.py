"""Sales trends by period, product and retailer. Rows without a date are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekofyear,
    when,
    xxhash64,
    year,
)

from shelfcast.functions.dates import week_ending_sunday, shift_weeks
from shelfcast.functions.measures import bit_mask
from shelfcast.operators.feeds import filter_dated_rows
from shelfcast.operators.skew import SkewAwareGroups
from shelfcast.schemas import SERIES_KEY

# Maps each period's label suffix to a bitmask of the months it covers.
_PERIOD_MONTH_MASKS = {
    "": 0b111_111_111_111,
    **{f"-Q{quarter + 1}": 0b111 << 3 * quarter for quarter in range(4)},
    **{f"-{month + 1:02d}": 1 << month for month in range(12)},
}

# 2**14 registers give a standard error of 0.8 percent at 16 KB per sketch.
_SKETCH_BITS = 14
_TRAILING_WEEKS = 12

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_period_totals(master: DataFrame) -> DataFrame:
    """Aggregate row counts, units and distinct SKUs sold by month, quarter and year, per retailer and overall.

    Each SKU is reduced to one row per year with a bitmask of the months in which it sold, so the exact distinct
    count for every period becomes a plain count.
    """
    month_bit = bit_mask(F.month("week_end") - 1)
    dated_rows = filter_dated_rows(master).select(
        *SERIES_KEY, "units", year("week_end").alias("year"), month_bit.alias("months")
    )
    group_keys = ["scope", "customer", "year"]
    both_scopes = inline(
        array(
            struct(lit("customer").alias("scope"), "customer"),
            struct(lit("all").alias("scope"), lit("").alias("customer")),
        )
    )
    monthly_sales = (
        dated_rows.groupBy("customer", "year", "months")
        .agg(count("*").alias("row_count"), F.sum("units").alias("units"))
        .select(both_scopes, "year", "months", "row_count", "units")
    )
    sku_month_masks = (
        dated_rows.filter(col("units") > 0)
        .groupBy(*SERIES_KEY, "year")
        .agg(bit_or("months").alias("months"))
        .select(both_scopes, "year", "sku", "months")
        .groupBy(*group_keys, "sku")
        .agg(bit_or("months").alias("months"))
    )
    period_masks = map_from_arrays(
        lit(list(_PERIOD_MONTH_MASKS)), lit(list(_PERIOD_MONTH_MASKS.values()))
    )
    return (
        monthly_sales.unionByName(sku_month_masks, allowMissingColumns=True)
        .select("*", explode(period_masks).alias("suffix", "period_months"))
        .filter(col("months").bitwiseAND(col("period_months")) != 0)
        .groupBy(
            "scope", "customer", concat(lpad("year", 4, "0"), "suffix").alias("period")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("units").alias("units"),
            count("sku").alias("selling_skus"),
        )
    )


def compute_product_trends(master: DataFrame) -> DataFrame:
    """Return weekly units per SKU, with the units of the prior week and of the same week in the prior year.

    The distinct count, sum and window share a single shuffle by SKU. Hot SKUs are too large for that, so they
    use a separate shuffle for each step, which reduces the data progressively.
    """
    sku_window = Window.partitionBy("sku").orderBy("day")

    def lag_units(days: int) -> Column:
        return F.max("units").over(sku_window.rangeBetween(-days, -days))

    def compute_trends(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("sku", week_ending_sunday(col("week_end")).alias("week_end"))
            .agg(
                F.sum("units").alias("units"),
                count_distinct("customer").alias("customers"),
            )
            .withColumn("day", unix_date("week_end"))
            .withColumns(
                {
                    "prior_week_units": lag_units(7),
                    "prior_year_units": lag_units(52 * 7),
                }
            )
            .withColumn("year_ratio", try_divide("units", "prior_year_units"))
            .drop("day")
        )

    sku_groups = SkewAwareGroups.of(master, ["sku"])
    return sku_groups.route(
        filter_dated_rows(master),
        ordinary=lambda df: compute_trends(df.repartition("sku")),
        hot=compute_trends,
    )


def rank_best_sellers(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` SKUs for each retailer and year, with their share of total units.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    group_keys = ["customer", "year"]
    yearly_sales = (
        filter_dated_rows(master)
        .filter(col("units") > 0)
        .groupBy("customer", year("week_end").alias("year"), "sku")
        .agg(F.sum("units").alias("units"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("units"), "sku")
    )
    return (
        yearly_sales.withColumn("sku_rank", rank)
        .filter(col("sku_rank") <= top_n)
        .join(
            yearly_sales.groupBy(*group_keys).agg(F.sum("units").alias("all_units")),
            group_keys,
        )
        .select(
            *group_keys,
            "sku_rank",
            "sku",
            "units",
            (col("units") / col("all_units")).alias("unit_share"),
        )
    )


def compute_seasonal_index(master: DataFrame) -> DataFrame:
    """Return mean units per SKU and ISO week, and their ratio to the SKU's overall mean."""
    sku_window = Window.partitionBy("sku")
    weekly_mean = col("units") / col("row_count")
    overall_mean = F.sum("units").over(sku_window) / F.sum("row_count").over(sku_window)
    return (
        filter_dated_rows(master)
        .groupBy("sku", weekofyear("week_end").alias("fw"))
        .agg(count("*").alias("row_count"), F.sum("units").alias("units"))
        .select(
            "sku",
            "fw",
            "row_count",
            weekly_mean.alias("mean_units"),
            try_divide(weekly_mean, overall_mean).alias("season_index"),
        )
    )


def estimate_weekly_reach(master: DataFrame) -> DataFrame:
    """Estimate distinct SKUs, retailers and series with sales per week, and series over the trailing 12 weeks.

    Weekly HyperLogLog sketches are built in one pass. The trailing count merges them without rescanning the data.
    """
    keys_by_metric = {"skus": ["sku"], "customers": ["customer"], "series": SERIES_KEY}
    sketches = (
        hll_sketch_agg(xxhash64(*keys), _SKETCH_BITS).alias(name)
        for name, keys in keys_by_metric.items()
    )
    weekly_sketches = (
        filter_dated_rows(master)
        .filter(col("units") > 0)
        .groupBy(week_ending_sunday(col("week_end")).alias("week_end"))
        .agg(count("*").alias("row_count"), F.sum("units").alias("units"), *sketches)
    )
    weekly_metrics = struct(
        "row_count",
        "units",
        *(hll_sketch_estimate(name).alias(name) for name in keys_by_metric),
    )
    week_offset = col("age")
    return (
        weekly_sketches.select("week_end", "series", weekly_metrics.alias("figures"))
        .withColumn("age", explode(sequence(lit(0), lit(_TRAILING_WEEKS - 1))))
        .groupBy(shift_weeks(col("week_end"), week_offset).alias("week_end"))
        .agg(
            first(when(week_offset == 0, col("figures")), ignorenulls=True).alias(
                "figures"
            ),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_12_weeks"),
        )
        .filter(col("figures").isNotNull())
        .select("week_end", "figures.*", "series_12_weeks")
    )


def estimate_unit_quantiles(sales_with_promo: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of weekly units per SKU, on and off promotion."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("units", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        filter_dated_rows(sales_with_promo)
        .groupBy("sku", "promo")
        .agg(
            count("*").alias("row_count"),
            F.max("units").alias("max_units"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
