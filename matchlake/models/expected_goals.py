"""Expected goals model based on each side's shots, possession and corners."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
)

from matchlake.functions.numbers import soft_clip, statistic_digits
from matchlake.operators.facts import explode_sides, side_label, with_date_and_scores
from matchlake.operators.statistics import STAT_NAMES
from matchlake.scaling.scratch import materialize

FEATURES = ("shots", "shots_on_target", "possession", "corners")


def predict_goals(
    bronze: DataFrame,
    last_training_season: int,
    feature_scale: float = 100.0,
    goal_scale: float = 30.0,
) -> DataFrame:
    """Train through ``last_training_season`` and predict ``expected_goals`` per side after it.

    The linear regression uses the normal equation solver, which needs one pass over the data.
    Least squares is sensitive to outliers such as typos, so features and goals are soft-clipped to
    their scales. If there is no training data, every prediction is 0.
    """
    sides = materialize(side_statistics(bronze)).dropna()
    feature_cols = [soft_clip(col(name), feature_scale) for name in FEATURES]
    feature_cols.append(col("is_home").cast("double"))
    is_training = col("season") <= last_training_season
    train_df = sides.filter(is_training).select(
        array_to_vector(array(*feature_cols)).alias("features"),
        soft_clip(col("goals"), goal_scale).alias("label"),
    )
    prediction = lit(0.0)
    if not train_df.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
        # Round off floating-point noise that depends on task completion order.
        terms = (
            value * round(weight, 8)
            for value, weight in zip(feature_cols, model.coefficients)
        )
        prediction = greatest(prediction, sum(terms) + round(model.intercept, 8))
    return sides.filter(~is_training).select(
        "record_id",
        side_label().alias("side"),
        "goals",
        prediction.alias("expected_goals"),
    )


def side_statistics(bronze: DataFrame) -> DataFrame:
    """Return one row per match and side, with goals and the first valid value of each feature."""
    sides = explode_sides(with_date_and_scores(bronze)).selectExpr(
        "record_id",
        "season",
        "is_home",
        "if(is_home, home_score, away_score) AS goals",
        "stats.stat AS names",
        "if(is_home, stats.home, stats.away) AS texts",
    )
    feature_cols = {name: _first_valid_stat(STAT_NAMES[name]) for name in FEATURES}
    return sides.withColumns(feature_cols).drop("names", "texts")


def _first_valid_stat(stat_name: str) -> Column:
    """Return the first valid value of a statistic.

    The first matching entry is almost always valid, so trying it first avoids an extra array scan.
    """
    first_value = statistic_digits(
        get("texts", (array_position("names", stat_name) - 1).cast("int"))
    )
    has_duplicates = size("names") - size(array_remove("names", stat_name)) > 1
    raw_values = F.filter("texts", lambda _, index: get("names", index) == stat_name)
    valid_values = array_compact(transform(raw_values, statistic_digits))
    return coalesce(first_value, when(has_duplicates, get(valid_values, 0))).try_cast(
        "double"
    )
