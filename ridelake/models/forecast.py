"""Forecast the daily number of ride starts per postcode."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit, ln, sequence, when

from ridelake.functions.times import date_of, is_weekend
from ridelake.operators.joins import lookup
from ridelake.operators.regression import fit_least_squares
from ridelake.session import materialize
from ridelake.sources.links import with_station
from ridelake.sources.operational import Source
from ridelake.warehouse.locks import clean_zipcode

# Regression terms: trend, weekend indicator and two seasonal harmonics.
# `years` is measured from the first forecast day.
_TERMS = {
    "growth": "years",
    "weekend_dip": "int(weekend)",
    "annual_sin": "sin(2 * pi() * years)",
    "annual_cos": "cos(2 * pi() * years)",
    "half_year_sin": "sin(4 * pi() * years)",
    "half_year_cos": "cos(4 * pi() * years)",
}


def count_daily_starts(source: Source) -> DataFrame:
    """Count ``rides`` per cleaned start postcode and date, omitting dates with no rides."""
    rides = source["rides"].filter("starttime IS NOT NULL")
    return (
        with_station(rides, source, "start", clean_zipcode("zipcode").alias("zipcode"))
        .groupBy(
            col("start_zipcode").alias("zipcode"), date_of("starttime").alias("date")
        )
        .agg(count("*").alias("rides"))
    )


def forecast_demand(
    source: Source,
    first_day: date,
    last_day: date,
    half_life: float = 1.0,
    ridge: float = 0.01,
) -> DataFrame:
    """Return ``forecast_rides`` and ``actual_rides`` for each known postcode and forecast day.

    A single postcode has too few daily rides to estimate its own seasonality, so one curve is
    fitted to the whole network and scaled per postcode, separately for weekdays and weekends.

    Training uses all rides before ``first_day``, with weights that halve every ``half_life``
    years. ``ridge`` regularizes the curve towards a constant, which matters for a short history.
    """
    daily_counts = materialize(count_daily_starts(source))
    decay = F.pow(2, datediff("date", lit(first_day)) / (365.25 * half_life))
    history = daily_counts.filter(col("date") < first_day).withColumn(
        "weight", decay * col("rides")
    )
    network_demand = _fit_network_demand(history, first_day, last_day, ridge)

    zipcode_totals = history.groupBy("zipcode").agg(
        F.sum(when(is_weekend("date"), col("weight"))).alias("weekend_rides"),
        F.sum(when(~is_weekend("date"), col("weight"))).alias("working_rides"),
    )
    past_by_day_type = network_demand.filter(col("date") < first_day).groupBy("weekend")
    demand_shares = (
        network_demand.filter(col("date") >= first_day)
        .join(
            past_by_day_type.agg(F.sum(decay * col("demand")).alias("past_demand")),
            "weekend",
        )
        .selectExpr("date", "weekend", "try_divide(demand, past_demand) AS share")
    )
    grid = zipcode_totals.withColumn(
        "date", explode(sequence(lit(first_day), lit(last_day)))
    )
    return (
        lookup(grid, demand_shares, "date", row_id="zipcode")
        .join(
            daily_counts.filter(col("date").between(first_day, last_day)),
            ["zipcode", "date"],
            "left",
        )
        .selectExpr(
            "zipcode",
            "date",
            "coalesce(rides, 0) AS actual_rides",
            "coalesce(share * IF(weekend, weekend_rides, working_rides), 0) AS forecast_rides",
        )
    )


def _fit_network_demand(
    history: DataFrame, first_day: date, last_day: date, ridge: float
) -> DataFrame:
    """Estimate relative network ``demand`` for each past day with rides and each forecast day.

    Days are weighted by ride count so that low-volume days before a launch do not inflate the trend.
    """
    daily_totals = history.groupBy("date").agg(
        ln(F.sum("rides")).alias("log_rides"), F.sum("weight").alias("weight")
    )
    offsets = history.sparkSession.range(0, (last_day - first_day).days + 1, 1, 1)
    forecast_dates = offsets.selectExpr(f"DATE '{first_day}' + int(id) AS date")
    features = materialize(
        daily_totals.unionByName(forecast_dates, allowMissingColumns=True)
        .withColumn("years", datediff("date", lit(first_day)) / 365.25)
        .withColumn("weekend", is_weekend("date"))
        .selectExpr("*", *(f"{formula} AS {term}" for term, formula in _TERMS.items()))
    )
    fit = fit_least_squares(
        features.filter("weight > 0"), list(_TERMS), "log_rides", "weight", ridge
    )
    log_demand_sql = " + ".join(
        f"{slope}D * {term}" for term, slope in fit.slopes.items()
    )
    return features.selectExpr("date", "weekend", f"exp({log_demand_sql}) AS demand")
