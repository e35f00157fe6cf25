"""Forecast next-day rain probability from each city's weather history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, hour, lag, lit, when

from tierforge.learning.regression import fit_probability
from tierforge.operators.cleaning import filter_valid_rows
from tierforge.operators.summaries import count_positive, summarize
from tierforge.session import materialize
from tierforge.weather.models import DAILY_KEY, PHYSICAL_RANGES

_EVENING_HOUR = 18
_LAG_FEATURES = (
    "wet",
    "wet_share",
    "evening_wet_share",
    "humidity",
    "evening_humidity",
)
_FEATURES = (*_LAG_FEATURES, "wet_days_share")


def _build_examples(hourly_df: DataFrame) -> DataFrame:
    """Build the rain label and lagged features for each city-day that follows an observed day."""
    precipitation = col("precipitation_mm")
    is_evening = hour("observed_at") >= _EVENING_HOUR
    humidity = PHYSICAL_RANGES["relative_humidity_pct"].or_null(
        col("relative_humidity_pct")
    )
    is_wet = (precipitation > 0).cast("int")
    daily_df = summarize(
        filter_valid_rows(hourly_df, ["city"]),
        DAILY_KEY,
        {
            "wet": (count_positive(precipitation) > 0).cast("int"),
            "wet_share": avg(is_wet),
            "evening_wet_share": avg(when(is_evening, is_wet)),
            "humidity": avg(humidity),
            "evening_humidity": avg(when(is_evening, humidity)),
        },
    )
    city_window = Window.partitionBy("city").orderBy("observed_date")
    history_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    examples_df = daily_df.select(
        *DAILY_KEY,
        (col("wet") == 1).alias("rained"),
        datediff("observed_date", lag("observed_date").over(city_window)).alias(
            "days_since"
        ),
        *(lag(name).over(city_window).alias(name) for name in _LAG_FEATURES),
        (
            (F.sum("wet").over(history_window) + 1)
            / (count("*").over(history_window) + 2)
        ).alias("wet_days_share"),
    )
    return examples_df.where(col("days_since") == 1).drop("days_since")


def forecast_rain(hourly_df: DataFrame, first_test_day: date) -> DataFrame:
    """Train on the city-days before ``first_test_day`` and predict rain probability for the rest.

    A day's features come only from earlier days. The result is empty if there are no training days.
    """
    examples_df = materialize(_build_examples(hourly_df), "rain-examples")
    is_test = col("observed_date") >= lit(first_test_day)
    probability = fit_probability(examples_df.where(~is_test), _FEATURES, col("rained"))
    forecasts_df = (
        examples_df.where(is_test)
        .withColumn("rain_probability", probability)
        .drop(*_FEATURES)
    )
    return forecasts_df.dropna(subset=["rain_probability"])
