"""Impute the poverty rate, which most countries lack, from the other indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, col, log

from tierforge.countries.checks import INDICATOR_RANGES
from tierforge.learning.regression import fit_probability
from tierforge.session import materialize


def impute_poverty(country_years_df: DataFrame, last_training_year: int) -> DataFrame:
    """Predict ``poverty_pct`` for every country-year that has a positive GDP and population.

    The poverty rate falls along a sigmoid as per-capita income grows, so it is fitted with
    fractional logistic regression. Years after ``last_training_year`` are held out for evaluation.
    Out-of-range inputs are treated as null. The result is empty if there are no training rows.
    """

    def null_if_out_of_range(name: str):
        return INDICATOR_RANGES[name].or_null(col(name))

    inflation = null_if_out_of_range("inflation_pct")
    poverty = null_if_out_of_range("poverty_pct")
    features = {
        "log_income": log("gdp_usd") - log("population"),
        "log_population": log("population"),
        "life_expectancy": null_if_out_of_range("life_expectancy_years"),
        "damped_inflation": asinh(inflation),
    }
    examples_df = country_years_df.where(
        (col("gdp_usd") > 0) & (col("population") > 0)
    ).select(
        "country_iso3",
        "year",
        poverty.alias("poverty_pct"),
        (poverty.isNotNull() & (col("year") <= last_training_year)).alias(
            "is_training"
        ),
        *(column.alias(name) for name, column in features.items()),
    )
    examples_df = materialize(examples_df, "poverty-examples")
    predicted_rate = fit_probability(
        examples_df.where("is_training"), list(features), col("poverty_pct") / 100
    )
    predictions_df = examples_df.withColumn(
        "predicted_poverty_pct", predicted_rate * 100
    ).drop(*features)
    return predictions_df.dropna(subset=["predicted_poverty_pct"])
