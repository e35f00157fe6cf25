"""Expected temperature ranges per city and hour of day, much tighter than the physical range."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, hour, lit, stddev_pop, when

from tierforge.operators.summaries import summarize

_OUTLIER_STDDEVS = 3.0


def temperature_bands(
    readings_df: DataFrame,
    first_test_day: date,
    num_stddevs: float = 2.2,
    min_readings: int = 14,
) -> DataFrame:
    """Fit a band to the readings before ``first_test_day``, and count later ones outside it.

    ``readings_df`` is the output of ``get_valid_temperatures``, so each city and hour of day has at
    most one row per day. The band is the mean plus or minus ``num_stddevs`` standard deviations,
    computed after excluding outliers, since a single one would make it too wide to be useful.
    """
    keys = ["city", "hour_of_day"]
    window = Window.partitionBy(*keys)
    temperature = col("temperature_c")
    is_training = col("observed_date") < lit(first_test_day)

    training_temp = when(is_training, temperature)
    deviation = F.abs(training_temp - avg(training_temp).over(window))
    inlier_temp = when(
        deviation <= _OUTLIER_STDDEVS * stddev_pop(training_temp).over(window) + 1e-9,
        training_temp,
    )
    mean = avg("tame").over(window)
    margin = num_stddevs * stddev_pop("tame").over(window)
    banded_df = (
        readings_df.withColumn("hour_of_day", hour("observed_at"))
        .withColumn("tame", inlier_temp)
        .withColumns(
            {"low_c": F.round(mean - margin, 2), "high_c": F.round(mean + margin, 2)}
        )
    )
    is_outside_band = ~temperature.between(col("low_c"), col("high_c"))
    aggregations = {
        "training_readings": count_if(is_training),
        "test_readings": count_if(~is_training),
        "low_c": F.min("low_c"),
        "high_c": F.max("high_c"),
        "test_outside": count_if(~is_training & is_outside_band),
    }
    return summarize(banded_df, keys, aggregations).where(
        col("training_readings") >= min_readings
    )
