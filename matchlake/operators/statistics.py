"""Aggregations of shots, possession and other match statistics, which arrive as text.

A value is valid if it is a plain decimal after removing percent signs and surrounding whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from matchlake.functions.numbers import statistic_digits
from matchlake.operators.cleansing import drop_blank
from matchlake.operators.facts import explode_sides, side_label
from matchlake.scaling.means import rounded_means
from matchlake.scaling.quantiles import quantile, with_cumulative_counts

# Maps each column name to the statistic's name in the source data.
STAT_NAMES = {
    "shots": "Shots",
    "shots_on_target": "Shots on target",
    "possession": "Possession",
    "passes": "Passes",
    "pass_accuracy": "Pass accuracy",
    "fouls": "Fouls",
    "corners": "Corners",
}

PROFILE_STATS = (
    "shots",
    "shots_on_target",
    "possession",
    "passes",
    "pass_accuracy",
    "fouls",
)

AVERAGE_GROUP_KEYS = ("season", "stat", "is_home")


def stat_averages(stats: DataFrame) -> DataFrame:
    """Compute each statistic's exact mean per season and side, rounded half up to two decimals."""
    return averages_of(count_stat_texts(stats))


def count_stat_texts(
    stats: DataFrame, keys: Sequence[str] = AVERAGE_GROUP_KEYS
) -> DataFrame:
    """Count each distinct ``text`` per group, so each value is parsed only once."""
    text = expr("if(is_home, home_value, away_value) AS text")
    return explode_sides(stats).groupBy(*keys, text).count()


def averages_of(counts: DataFrame) -> DataFrame:
    """Derive ``stat_averages`` from the output of ``count_stat_texts``."""
    means = rounded_means(_parse_stat_values(counts), AVERAGE_GROUP_KEYS, "mean_value")
    return means.select("season", "stat", side_label().alias("side"), "mean_value")


def stat_quantiles(
    stats: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute the range and quantiles of each statistic per season, across both sides.

    Statistics have a few hundred distinct values, so counting is exact and cheaper than a sketch.
    """
    keys = ("season", "stat")
    cumulative = with_cumulative_counts(
        _parse_stat_values(count_stat_texts(stats, keys)), keys, "value", "uses"
    )
    summary = cumulative.groupBy(*keys).agg(
        F.sum("uses").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            quantile("value", percentile).alias(f"p{percentile}")
            for percentile in percentiles
        ),
    )
    return summary.filter("value_count > 0")


def club_stat_means(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean and ``*_count`` of each selected statistic per season and non-blank club."""
    entries = bronze.selectExpr("season", "clubs", "inline(stats)")
    selected = entries.filter(
        col("stat").isin([STAT_NAMES[column] for column in columns])
    )
    values = explode_sides(selected).select(
        "season",
        expr("if(is_home, clubs.home, clubs.away) AS club"),
        "stat",
        statistic_digits(expr("if(is_home, home, away)"))
        .try_cast("double")
        .alias("value"),
    )
    aggregates = []
    for column in columns:
        value = when(col("stat") == STAT_NAMES[column], col("value"))
        aggregates += [avg(value).alias(column), count(value).alias(f"{column}_count")]
    return drop_blank(values, "club").groupBy("season", "club").agg(*aggregates)


def club_stat_profile(bronze: DataFrame) -> DataFrame:
    """Compute each club's mean statistics per season, with prior-season shots and possession."""
    means = club_stat_means(bronze, PROFILE_STATS).dropna(
        how="all", subset=PROFILE_STATS
    )
    prior_season_window = (
        Window.partitionBy("club").orderBy("season").rangeBetween(-1, -1)
    )
    return means.select(
        "season",
        "club",
        *PROFILE_STATS,
        F.max("shots").over(prior_season_window).alias("previous_shots"),
        F.max("possession").over(prior_season_window).alias("previous_possession"),
    )


def _parse_stat_values(counts: DataFrame) -> DataFrame:
    """Parse each text into ``digits`` and ``value``, with its count as ``uses`` (0 if invalid)."""
    parsed = counts.withColumn("digits", statistic_digits("text")).selectExpr(
        "*",
        "try_cast(digits AS double) AS value",
        "if(digits IS NULL, 0, count) AS uses",
    )
    return parsed.drop("text", "count")
