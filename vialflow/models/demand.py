"""Forecast daily bookings per city, for planning sample collector capacity."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
)

from vialflow.functions.clock import resolve_date
from vialflow.functions.nulls import all_not_null
from vialflow.functions.numbers import or_zero, truncating_div, sum_if
from vialflow.plans.bookings import all_bookings
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize

# Weekly exponential decay with a half-life of six weeks.
_DECAY_FACTOR = 0.5 ** (1 / 6)
# Cap on the extrapolated weekly change; a steeper trend would come from too short a history.
_MAX_WEEKLY_GROWTH = 1.05
_BASELINE_DAYS = 28


@dataclass(frozen=True)
class _TrendSeasonality:
    """The weekly growth factor and day-of-week factors (Monday first) shared by all cities."""

    growth: float
    weekdays: list[float]


def forecast_demand(
    spark: SparkSession, source: Source, first_day: date | None = None, days: int = 14
) -> DataFrame:
    """Forecast each city's daily bookings for `days` days, using history before `first_day`.

    `forecast` is the city's recent level times a trend and a day-of-week factor. Both factors are
    pooled across cities, since most have too little data to estimate them. The result also has the
    `actual` count and a `baseline`, the city's unweighted average over the last four weeks.
    """
    first_day = resolve_date(spark, first_day)
    daily_counts = (
        all_bookings(open_tables(spark, source))
        .filter(all_not_null("city_id", "booking_date"))
        .groupBy("city_id", "booking_date")
        .agg(count("*").alias("actual"))
    )
    daily_counts = materialize(daily_counts, "daily")
    days_ago = datediff(lit(first_day), "booking_date")
    history = (
        daily_counts.filter(days_ago > 0)
        .withColumn("weeks_ago", truncating_div(days_ago - 1, 7))
        .withColumn("faded", col("actual") * F.pow(_DECAY_FACTOR, "weeks_ago"))
    )
    factors = _fit_trend_seasonality(history)
    city_levels = history.groupBy("city_id").agg(
        (F.sum("faded") * (1 - _DECAY_FACTOR / factors.growth) / 7).alias("level"),
        (sum_if(days_ago <= _BASELINE_DAYS, "actual") / _BASELINE_DAYS).alias(
            "baseline"
        ),
    )
    # The level is centred on the middle of the last week, four days before `first_day`.
    trend = F.pow(factors.growth, (4 - days_ago) / 7)
    seasonality = get(lit(factors.weekdays), F.weekday("booking_date"))
    horizon = sequence(lit(first_day), date_add(lit(first_day), days - 1))
    return (
        city_levels.withColumn("booking_date", explode(horizon))
        .join(daily_counts, ["city_id", "booking_date"], "left")
        .select(
            "city_id",
            "booking_date",
            or_zero("actual").alias("actual"),
            "baseline",
            (col("level") * trend * seasonality).alias("forecast"),
        )
    )


def _fit_trend_seasonality(history: DataFrame) -> _TrendSeasonality:
    weekday = F.weekday("booking_date")
    mean_age, *volumes = history.agg(
        try_divide(F.sum(col("faded") * col("weeks_ago")), F.sum("faded")),
        # Add-one smoothing keeps a sparse history from giving any weekday a factor of zero.
        *[sum_if(weekday == day, "faded") + 1 for day in range(7)],
    ).first()
    # With constant growth, decayed weekly counts form a geometric series; mean age gives its ratio.
    growth = _DECAY_FACTOR * (1 + mean_age) / mean_age if mean_age else 1.0
    return _TrendSeasonality(
        growth=min(max(growth, 1 / _MAX_WEEKLY_GROWTH), _MAX_WEEKLY_GROWTH),
        weekdays=[7 * volume / sum(volumes) for volume in volumes],
    )
