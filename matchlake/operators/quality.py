"""Data quality reports on completeness, consistency and cross-source reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    size,
    struct,
    zeroifnull,
)

from matchlake.frames import union_all
from matchlake.functions.nested import goal_count
from matchlake.functions.text import is_not_blank
from matchlake.operators.cleansing import normalize_names
from matchlake.operators.facts import DELIVERY_ORDER, with_date_and_scores
from matchlake.scaling.joins import lookup_join
from matchlake.schemas import LEAGUE, MATCH_KEY, SCORES, SIDES


def quality_report(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Count the data quality issues that would distort the marts, per competition and season.

    An orphan is a live event whose match is not in Bronze. Both inputs are aggregated to one row
    per match rather than joined, so a match with many duplicates or events cannot skew one task.
    """
    goal_counts = (
        goal_count(col(f"goals_player.{side}")).alias(f"{side}_listed")
        for side in SIDES
    )
    deliveries = with_date_and_scores(bronze).select("*", "clubs.*", *goal_counts)
    has_score = expr("home_score IS NOT NULL AND away_score IS NOT NULL")
    has_score_mismatch = expr(
        "home_listed + away_listed > 0 AND (home_listed != home_score OR away_listed != away_score)"
    )
    metrics = {
        "matches": count("*"),
        "duplicate_keys": count("*") - 1,
        "null_dates": count_if(isnull("match_date")),
        "null_scores": count_if(~has_score),
        "score_mismatches": count_if(has_score & has_score_mismatch),
    }
    bronze_metrics = deliveries.groupBy(*MATCH_KEY, "match_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    distinct_events = events.select(*MATCH_KEY, "event_id").distinct()
    metric_sums = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    by_match = union_all([bronze_metrics, distinct_events]).groupBy(*MATCH_KEY)
    matches = by_match.agg(*metric_sums, count("event_id").alias("events"))
    orphan_count = expr(
        "sum(if(matches = 0 OR home IS NULL OR away IS NULL, events, 0))"
    )
    return matches.groupBy(*LEAGUE).agg(
        *metric_sums, orphan_count.alias("orphan_events")
    )


def season_coverage(bronze: DataFrame) -> DataFrame:
    """Count rounds and matches with statistics, goals and cards, per competition and season."""
    # A concatenated string is blank only if all of its inputs are blank.
    has_stat_values = is_not_blank(concat_ws("", "stats.home", "stats.away"))
    card_player_cols = [
        f"cards.{side}.{colour}.player"
        for side in SIDES
        for colour in ("yellow", "red")
    ]
    has_cards = is_not_blank(concat_ws("", *card_player_cols))
    total_goals = goal_count(col("goals_player.home")) + goal_count(
        col("goals_player.away")
    )
    return bronze.groupBy(*LEAGUE).agg(
        count_distinct("round_no").alias("rounds"),
        F.max("round_no").alias("last_round"),
        count("*").alias("matches"),
        count_if(size("stats") > 0).alias("with_stats_listed"),
        count_if(has_stat_values).alias("with_stats_filled"),
        count_if(total_goals > 0).alias("with_goals"),
        count_if(has_cards).alias("with_cards"),
    )


def source_reconciliation(flat_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile flat-file scores with the match fact table for the seasons the flat files cover.

    Compares the latest version of each match from each source, after normalizing club names.
    """
    covered_matches = lookup_join(
        matches, flat_matches.select(*LEAGUE).distinct(), LEAGUE, "left_semi"
    )
    versions = union_all(
        [
            flat_matches.select(*MATCH_KEY, struct("line_no", *SCORES).alias("csv")),
            covered_matches.select(
                *MATCH_KEY, struct(*DELIVERY_ORDER, *SCORES).alias("json")
            ),
        ]
    )
    by_match = normalize_names(versions, "home", "away").groupBy(*MATCH_KEY)
    return by_match.agg(
        F.max("csv").alias("csv"), F.max("json").alias("json")
    ).selectExpr(
        *MATCH_KEY,
        *(
            f"{source}.{name} AS {source}_{name}"
            for source in ("csv", "json")
            for name in SCORES
        ),
        """CASE WHEN json IS NULL THEN 'ONLY_CSV'
                WHEN csv IS NULL THEN 'ONLY_JSON'
                WHEN csv.home_score <=> json.home_score AND csv.away_score <=> json.away_score
                THEN 'AGREE' ELSE 'DIFFERS' END AS status""",
    )


def result_corrections(matches: DataFrame) -> DataFrame:
    """Return the matches whose score differs between their first and latest deliveries.

    These show how far back, and how late, corrections can still change published tables. The
    ``effect`` is SCORE_ADDED, SCORE_WITHDRAWN, RESULT_CHANGED or otherwise GOALS_CHANGED.
    """
    version = struct(*DELIVERY_ORDER, *SCORES)
    by_match = normalize_names(matches, "home", "away").groupBy(*MATCH_KEY)
    first_and_last = by_match.agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    first_outcome = "sign(bigint(first.home_score) - first.away_score)"
    last_outcome = "sign(bigint(last.home_score) - last.away_score)"
    same_score = (
        "first.home_score <=> last.home_score AND first.away_score <=> last.away_score"
    )
    return first_and_last.filter(
        f"NOT ({same_score}) AND nvl({first_outcome}, {last_outcome}) IS NOT NULL"
    ).selectExpr(
        *MATCH_KEY,
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in ("first", "last")
            for name in SCORES
        ),
        f"""CASE WHEN {first_outcome} IS NULL THEN 'SCORE_ADDED'
                 WHEN {last_outcome} IS NULL THEN 'SCORE_WITHDRAWN'
                 WHEN {first_outcome} != {last_outcome} THEN 'RESULT_CHANGED'
                 ELSE 'GOALS_CHANGED' END AS effect""",
        "first.ingested_at AS first_ingested_at",
        "last.ingested_at AS last_ingested_at",
    )
