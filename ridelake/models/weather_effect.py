"""Estimate the effect of weather on hourly demand."""

from pyspark.sql import DataFrame

from ridelake.analytics.demand import count_rides_per_weather_report
from ridelake.operators.regression import fit_least_squares
from ridelake.sources.operational import Source
from ridelake.sources.schemas import literal_frame
from ridelake.warehouse.weather import FREEZING_K, UNPLEASANT

_TERMS = {
    "temp_c": f"temp_k - {FREEZING_K}D",
    "unpleasant": f"int(weather_type = '{UNPLEASANT}')",
    "weekend": "int(weekday(hour_start) >= 5)",
    "rush_hour": "int(hour(hour_start) IN (7, 8, 16, 17))",
}
_RESULT_SCHEMA = {"term": "string", "coefficient": "double", "observations": "bigint"}


def estimate_weather_effects(source: Source, reports: DataFrame) -> DataFrame:
    """Regress rides per reported hour on temperature, wet weather, weekends and rush hours.

    Coefficients are null if the fit has no unique solution, e.g. when the terms are collinear.
    """
    hourly_features = count_rides_per_weather_report(source, reports).selectExpr(
        "ride_count", *(f"{formula} AS {term}" for term, formula in _TERMS.items())
    )
    fit = fit_least_squares(hourly_features, list(_TERMS), "ride_count")
    rows = [
        (term, coefficient if fit.unique else None, fit.observations)
        for term, coefficient in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    return literal_frame(source.spark, _RESULT_SCHEMA, rows)
