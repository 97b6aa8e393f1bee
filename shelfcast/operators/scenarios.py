"""Forecast planned and what-if promotion scenarios against a no-promotion baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode_outer,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfcast.errors import OptionError
from shelfcast.functions.dates import shift_weeks
from shelfcast.functions.measures import sum_where
from shelfcast.models.predictors import Predictor
from shelfcast.models.recursion import forecast_path
from shelfcast.operators.forecast import series_state, explode_steps
from shelfcast.operators.lookups import lookup_join
from shelfcast.operators.ordering import DateRange, get_date_range
from shelfcast.operators.promotions import (
    date_block_id,
    span_covers_day,
    resolve_overlapping_spans,
)
from shelfcast.schemas import HORIZON, SERIES_KEY
from shelfcast.sources.storage import checkpoint


def build_promotion_plan(
    calendar: DataFrame, origin: Column, horizon: int
) -> DataFrame:
    """Build a `plan` of weekly flags and discounts per SKU promoted in the horizon. Unknown discounts default to 0."""
    step = col("step")
    week_end = shift_weeks(origin, step)
    promoted_steps = (
        resolve_overlapping_spans(
            calendar, DateRange(shift_weeks(origin, 1), shift_weeks(origin, horizon))
        )
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .filter((date_block_id(week_end) == col("block")) & span_covers_day(week_end))
    )

    def collect_by_step(value: Column) -> Column:
        return array(
            *(
                coalesce(F.max(when(step == n, value)), lit(0))
                for n in range(1, horizon + 1)
            )
        )

    plan = struct(
        collect_by_step(lit(1)).alias("promo"),
        collect_by_step(col("discount")).alias("discount"),
    )
    return promoted_steps.groupBy("sku").agg(plan.alias("plan"))


def forecast_with_plan(
    master: DataFrame, calendar: DataFrame, predictor: Predictor, horizon: int = HORIZON
) -> DataFrame:
    """Forecast with the planned promotions, alongside the no-promotion baseline (`predicted_without`).

    Both recursions start from the same state row in the same pass, so their results need no join.
    """
    origin = get_date_range(master).last
    state = checkpoint(series_state(master, calendar, [origin]))
    planned = lookup_join(
        state,
        build_promotion_plan(calendar, origin, horizon),
        ["sku"],
        "left",
        spread_by=["customer"],
    )
    paths = planned.withColumns(
        {
            "with_plan": forecast_path(
                predictor, horizon, ["promo", "discount"], col("plan")
            ),
            "without": forecast_path(predictor, horizon),
        }
    )
    return explode_steps(paths, arrays_zip("with_plan", "without")).select(
        *SERIES_KEY,
        "step",
        "week_end",
        "with_plan.*",
        col("without.predicted").alias("predicted_without"),
    )


def compare_discounts(
    state: DataFrame,
    predictor: Predictor,
    discounts: Sequence[float],
    promo_weeks: int,
    horizon: int = HORIZON,
) -> DataFrame:
    """Estimate the effect over the horizon of a promotion in the first `promo_weeks` weeks, per SKU and discount.

    `lift_units` are incremental units during the promotion; `carryover_units` come after it and are often negative.
    `revenue_ratio` is scenario revenue divided by the revenue from `baseline_units` at the regular price.
    """
    if not 1 <= promo_weeks <= horizon:
        raise OptionError(
            "the promotion must last at least a week and end within the horizon"
        )
    discount = col("discount")
    plan = struct(
        array_repeat(lit(1), promo_weeks).alias("promo"),
        array_repeat(discount, promo_weeks).alias("discount"),
    )
    scenario_weeks = (
        state.withColumn("without", forecast_path(predictor, horizon))
        .withColumn("discount", explode(lit(sorted(set(map(float, discounts))))))
        .withColumn("with_plan", forecast_path(predictor, horizon, plan=plan))
        .select(
            "sku",
            discount,
            posexplode_outer(arrays_zip("with_plan", "without")).alias("place", "week"),
        )
    )
    units = col("week.with_plan.predicted")
    baseline = col("week.without.predicted")
    is_promoted = col("place") < promo_weeks
    return scenario_weeks.groupBy("sku", discount).agg(
        count_if(col("place") == 0).alias("series_count"),
        F.sum(baseline).alias("baseline_units"),
        sum_where(is_promoted, units - baseline).alias("lift_units"),
        sum_where(~is_promoted, units - baseline).alias("carryover_units"),
        try_divide(
            F.sum(units) - sum_where(is_promoted, units * discount), F.sum(baseline)
        ).alias("revenue_ratio"),
    )
