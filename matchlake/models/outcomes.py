"""Predict home win, draw and away win probabilities from pre-match data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit, zeroifnull

from matchlake import labels
from matchlake.frames import create_small_df
from matchlake.functions.numbers import soft_clip
from matchlake.operators.facts import explode_sides, filter_played_matches
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize
from matchlake.schemas import MATCH_KEY, SIDES

# Maps each probability column to its outcome label, in class index order.
OUTCOMES = {"p_home": labels.HOME, "p_draw": labels.DRAW, "p_away": labels.AWAY}

# Weights for matches from one, two and three seasons ago; the current season has weight 1.
SEASON_WEIGHTS = (0.8, 0.6, 0.4)

# Pseudo-count of draws added to every club, to avoid extreme estimates from small samples.
PRIOR_MATCHES = 8

# Coefficients are rounded to remove floating-point noise that depends on task completion order.
_WEIGHT_DECIMALS = 6


def predict_outcomes(
    matches: DataFrame, last_training_season: int, margin_scale: float = 5.0
) -> DataFrame:
    """Train on played matches through a season and predict outcome probabilities for later ones.

    The model is a multinomial logistic regression on ``strength_gap``. Very large goal margins add
    little information and may be typos, so margins are soft-clipped to ``margin_scale`` goals.
    """
    dataset = materialize(with_strength_gap(matches, margin_scale))
    is_training = col("season") <= last_training_season
    # One synthetic match per outcome at gaps of -1 and 1 keeps every probability positive.
    prior_rows = [(gap, label) for gap in (-1.0, 1.0) for label in range(len(OUTCOMES))]
    prior_df = create_small_df(
        dataset.sparkSession, prior_rows, "strength_gap DOUBLE, label INT"
    )
    train_df = (
        dataset.filter(is_training).select(prior_df.columns).union(prior_df.coalesce(1))
    )
    features_df = train_df.withColumn(
        "features", array_to_vector(array("strength_gap"))
    )
    model = LogisticRegression(family="multinomial", tol=1e-4).fit(features_df)

    slopes = model.coefficientMatrix.toArray()[:, 0].round(_WEIGHT_DECIMALS).tolist()
    intercepts = model.interceptVector.toArray().round(_WEIGHT_DECIMALS).tolist()
    exp_logits = [
        exp(col("strength_gap") * slope + bias)
        for slope, bias in zip(slopes, intercepts)
    ]
    return dataset.filter(~is_training).select(
        "record_id",
        lit(list(OUTCOMES.values()))[col("label")].alias("outcome"),
        *(
            (exp_logit / sum(exp_logits)).alias(name)
            for exp_logit, name in zip(exp_logits, OUTCOMES)
        ),
    )


def with_strength_gap(matches: DataFrame, margin_scale: float) -> DataFrame:
    """Return each played match's ``label`` and pre-match ``strength_gap`` (home minus away)."""
    margin = soft_clip(expr("bigint(home_score) - away_score"), margin_scale)
    played = filter_played_matches(matches).select(
        "record_id", *MATCH_KEY, margin.alias("margin")
    )
    strengths = _strength_before_round(played)
    for side in SIDES:
        side_strengths = strengths.withColumnsRenamed(
            {"club": side, "strength": f"{side}_strength"}
        )
        played = lookup_join(
            played, side_strengths, ["competition", "season", "round_no", side]
        )
    return played.selectExpr(
        "record_id",
        "season",
        "home_strength - away_strength AS strength_gap",
        "int(1 - sign(margin)) AS label",
    )


def _strength_before_round(matches: DataFrame) -> DataFrame:
    """Compute each club's weighted mean margin over a competition's earlier rounds and seasons."""
    club = expr("if(is_home, home, away) AS club")
    grouped = explode_sides(matches).groupBy("competition", club, "season", "round_no")
    per_round = grouped.agg(expr("avg(if(is_home, margin, -margin)) AS margin"))
    # One row per round bounds the window partition size, even for a placeholder club name.
    club_window = Window.partitionBy("competition", "club").orderBy("season")
    season_window = Window.partitionBy("competition", "club", "season").orderBy(
        "round_no"
    )
    frames = [(1.0, season_window.rowsBetween(Window.unboundedPreceding, -1))]
    frames += [
        (weight, club_window.rangeBetween(-lag, -lag))
        for lag, weight in enumerate(SEASON_WEIGHTS, 1)
    ]
    weighted_sum = sum(
        zeroifnull(F.sum("margin").over(frame)) * weight for weight, frame in frames
    )
    weighted_count = sum(count("*").over(frame) * weight for weight, frame in frames)
    strength = (weighted_sum / (weighted_count + PRIOR_MATCHES)).alias("strength")
    return per_round.select("competition", "season", "round_no", "club", strength)
