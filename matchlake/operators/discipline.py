"""Card counts and discipline rankings by club."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from matchlake import labels
from matchlake.operators.facts import club_results
from matchlake.scaling import windows
from matchlake.schemas import LEAGUE


def cards_by_club(cards: DataFrame) -> DataFrame:
    """Count yellow and red cards per season and club, omitting clubs with no cards."""
    return cards.groupBy("season", "club").agg(*_card_counts())


def discipline_ranking(matches: DataFrame, cards: DataFrame) -> DataFrame:
    """Rank clubs by most and by fewest cards within each competition and season.

    Aggregating the union of matches and cards retains clubs with no cards and avoids an outer join.
    """
    keys = (*LEAGUE, "club")
    appearances = club_results(matches).selectExpr(*keys, "string(NULL) AS colour")
    combined = appearances.unionByName(cards.select(*keys, "colour"))
    club_totals = combined.groupBy(*keys).agg(
        expr("count_if(colour IS NULL) AS played"),
        *_card_counts(),
        count("colour").alias("cards"),
    )
    card_rates = club_totals.withColumn(
        "cards_per_match", try_divide("cards", "played")
    )
    ranked = windows.dense_rank(
        card_rates, LEAGUE, ["cards", "red_cards"], "most_carded_rank"
    )
    with_max_rank = windows.with_group_aggregates(
        ranked, LEAGUE, {"last_rank": F.max("most_carded_rank")}
    )
    fair_play_rank = expr("last_rank + 1 - most_carded_rank")
    return with_max_rank.withColumn("fair_play_rank", fair_play_rank).drop(
        "cards", "last_rank"
    )


def _card_counts() -> tuple[Column, Column]:
    return (
        count_if(col("colour") == labels.YELLOW).alias("yellow_cards"),
        count_if(col("colour") == labels.RED).alias("red_cards"),
    )
