"""Predict churn for active riders."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from ridelake.analytics.riders import get_user_rides
from ridelake.functions.times import DAY, elapsed, wall_clock
from ridelake.session import materialize
from ridelake.sources.operational import Source

# A user is active if they rode within this many days before a cutoff, and churned if they did not
# ride within this many days after it.
WINDOW_DAYS = 180

# Aggregates over a user's rides before the cutoff, where ``age`` is the ride's age in days.
_FEATURES = (
    "ln(1 + min(age))",
    f"min(age) / {WINDOW_DAYS}",
    "ln(1 + least(max(age), 730))",
    "ln(1 + count_if(age <= 30))",
    "ln(1 + count_if(age <= 90))",
    f"ln(1 + count_if(age <= {WINDOW_DAYS}))",
    "ln(1 + count_if(age <= 365))",
    # Expected number of rides since the user's last ride, given their usual ride frequency.
    "ln(1 + min(age) * count_if(age <= 365) / (30 + least(max(age), 365)))",
)


def build_churn_examples(source: Source, cutoffs: list[date]) -> DataFrame:
    """Build ``habits`` features and a ``churned`` label for the users active at each ``cutoff``."""
    cutoff_col = explode(array(*map(wall_clock, cutoffs)))
    return (
        get_user_rides(source)
        .select("userid", "starttime", cutoff_col.alias("cutoff"))
        .withColumn("days_ahead", elapsed("cutoff", "starttime") / DAY)
        .selectExpr("*", "IF(days_ahead < 0, -days_ahead, NULL) AS age")
        .groupBy("userid", "cutoff")
        .agg(
            expr(f"min(age) <= {WINDOW_DAYS} AS active"),
            expr(
                f"count_if(days_ahead >= 0 AND days_ahead < {WINDOW_DAYS}) = 0 AS churned"
            ),
            expr(f"array({', '.join(_FEATURES)}) AS habits"),
        )
        .filter("active")
    )


def predict_churn(source: Source, cutoff: date) -> DataFrame:
    """Return each active user's ``churn_probability`` at ``cutoff`` and actual ``churned`` label.

    The model is trained on the same season one year earlier, so all training labels are known by
    the cutoff. If the training set lacks either class, every user gets its smoothed churn rate.
    """
    examples = materialize(
        build_churn_examples(source, [cutoff - timedelta(days=365), cutoff])
    )
    examples = examples.withColumns(
        {"features": array_to_vector("habits"), "label": col("churned").cast("double")}
    )
    is_train = col("cutoff") < wall_clock(cutoff)
    train = examples.filter(is_train)
    test = examples.filter(~is_train)
    num_users, num_churned = train.selectExpr("count(*)", "count_if(churned)").first()
    if 0 < num_churned < num_users:
        test = LogisticRegression(regParam=0.01, tol=1e-4).fit(train).transform(test)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((num_churned + 1) / (num_users + 2))
    return test.select("userid", "churned", probability.alias("churn_probability"))
