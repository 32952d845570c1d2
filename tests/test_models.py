"""Evaluate models on held-out seasons and approximations against exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from matchlake import labels
from matchlake.frames import union_all
from matchlake.models.expected_goals import predict_goals
from matchlake.models.outcomes import OUTCOMES, predict_outcomes
from matchlake.models.styles import STYLE_FEATURES
from matchlake.operators.statistics import STAT_NAMES
from matchlake.queries import players, silver, strength
from matchlake.session import session_settings
from tests.hostile import write_tables
from tests.support import assert_same_rows, to_sorted_tuples, run_sql_file

MODELS = [
    strength.match_outcome_model,
    strength.goals_from_stats_model,
    strength.playing_style_clusters,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_outcome_model_beats_class_prior_baseline(spark, data_dir):
    sides = run_sql_file(data_dir, "delivery_sides").select(
        ["record_id", "season", "is_home", "is_proper", "points"]
    )
    matches = (
        sides.to_pandas().dropna().query("is_home and is_proper").set_index("record_id")
    )
    true_outcomes = matches.points.map(dict(zip((3, 1, 0), OUTCOMES.values())))
    class_priors = true_outcomes[matches.season <= 2022].value_counts(normalize=True)

    scored = (
        strength.match_outcome_model(spark, data_dir).toPandas().set_index("record_id")
    )
    assert scored.outcome.to_dict() == true_outcomes[matches.season > 2022].to_dict()
    assert np.allclose(scored[list(OUTCOMES)].sum(axis=1), 1)
    true_class_probs = sum(
        scored[name] * (scored.outcome == label) for name, label in OUTCOMES.items()
    )
    assert (
        np.log(true_class_probs).mean()
        / np.log(scored.outcome.map(class_priors)).mean()
        < 0.98
    )


def test_outcome_model_has_no_leakage_from_current_or_later_rounds(spark, data_root):
    matches = silver.fact_match(spark, str(data_root / "sf0.01"))
    is_future = expr("season > 2024 OR season = 2024 AND round_no >= 5")
    perturbed = matches.withColumn(
        "away_score", col("away_score") + is_future.cast("int") * 9
    )
    eval_matches = matches.where("season = 2024 AND round_no <= 5")
    before, after = (
        to_sorted_tuples(
            predict_outcomes(df, 2022)
            .drop("outcome")
            .join(eval_matches, "record_id", "semi")
        )
        for df in (matches, perturbed)
    )
    assert before and before == after


def test_expected_goals_beat_training_mean_baseline(spark, data_dir):
    stats = run_sql_file(data_dir, "stat_values").to_pandas().dropna(subset="goals_for")
    feature_stats = stats[
        stats.stat.isin(["Shots", "Shots on target", "Possession", "Corners"])
    ]
    feature_counts = feature_stats.groupby(
        ["record_id", "side", "goals_for", "season"]
    ).stat.nunique()
    sides = feature_counts[feature_counts == 4].reset_index()

    scored = strength.goals_from_stats_model(spark, data_dir).toPandas()
    assert_same_rows(scored.values[:, :3], sides[sides.season > 2022].values[:, :3])
    assert (scored.expected_goals >= 0).all()
    baseline_errors = scored.goals - sides[sides.season <= 2022].goals_for.mean()
    assert (
        np.linalg.norm(scored.goals - scored.expected_goals)
        / np.linalg.norm(baseline_errors)
        < 0.85
    )


def test_expected_goals_extrapolate_and_are_robust_to_label_outlier(spark, data_root):
    bronze = silver.bronze(spark, str(data_root / "sf0.01"))

    def make_match(record_id, season, goals, value):
        stat_template = f"('{value}' AS home, '{{}}' AS stat, '' AS away)"
        stats = ", ".join(map(stat_template.format, STAT_NAMES.values()))
        return spark.sql(
            f"""SELECT {record_id}L AS record_id, {season}L AS season, array({stats}) AS stats,
                       ('{goals}' AS home, '0' AS away) AS goals"""
        )

    matches = union_all(
        [bronze, make_match(-1, 2024, 0, 110), make_match(-2, 2024, 0, 120)]
    )
    clean_preds, outlier_preds = (
        predict_goals(df, 2022)
        .toPandas()
        .set_index(["record_id", "side"])
        .expected_goals
        for df in (matches, union_all([matches, make_match(-3, 2020, 10**9, 5)]))
    )
    assert clean_preds[-2, labels.HOME] > clean_preds[-1, labels.HOME]
    assert (clean_preds - outlier_preds).abs().median() < 0.05


def test_style_clusters_explain_at_least_half_of_variance(spark, data_dir):
    clubs = strength.playing_style_clusters(spark, data_dir).toPandas()
    features = clubs[list(STYLE_FEATURES)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(clubs["style"]).transform("mean")
    assert set(clubs["style"]) == {0, 1, 2, 3}
    assert (residuals**2).values.sum() / (z_scores**2).values.sum() <= 0.5


@pytest.mark.parametrize("model", MODELS)
def test_models_are_deterministic_across_partitionings_on_hostile_data(
    spark, hostile_dir, model
):
    first_run = to_sorted_tuples(model(spark, hostile_dir))
    partition_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_settings):
        assert_same_rows(model(spark, hostile_dir), first_run)
    assert first_run and all(0 <= row[-1] < float("inf") for row in first_run)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert to_sorted_tuples(model(spark, write_tables(tmp_path, {}))) == []


def test_approx_player_counts_are_within_five_percent(spark, data_dir):
    names_by_group = defaultdict(list)
    events = run_sql_file(data_dir, "player_events").select(
        ["competition", "season", "player"]
    )
    for competition, season, player in zip(*events.to_pydict().values()):
        names_by_group["competition_season", competition, season].append(player)
        names_by_group["competition", competition, None].append(player)
        names_by_group["season", None, season].append(player)
        names_by_group["all", None, None].append(player)
    rows = to_sorted_tuples(players.approx_player_counts(spark, data_dir))
    assert {row[:3]: row[3] for row in rows} == {
        group: len(names) for group, names in names_by_group.items()
    }
    for *group, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(names_by_group[tuple(group)])), rel=0.05, abs=3
        )
