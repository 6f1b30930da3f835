"""Tests for model invariants and held-out accuracy on synthetic scorecards with known structure."""

import numpy as np
import pandas as pd
import pytest

from cartilha import tables
from cartilha.models import clusters, forecast, trend
from cartilha.models.cross_fit import ModelFamily, cross_fit
from cartilha.tables import DEFICIT, MUNICIPALITY, PARTICIPATION, RATE, SCORE, YEAR
from tests.builders import create_df, create_table_df
from tests.comparison import assert_rows_equal
from tests.example import load

MEASURES = (RATE, DEFICIT, PARTICIPATION, SCORE, "gap_rede")


def generate_scorecards(num_municipalities):
    """Generate three years of rates around each municipality's baseline, with more noise for fewer students."""
    rng = np.random.default_rng(4)
    baseline = rng.normal(60, 10, num_municipalities)
    student_counts = rng.integers(0, 200, num_municipalities)
    target = baseline + rng.normal(2, 6, num_municipalities)
    yearly_scorecards = []
    for year_offset, year in enumerate([2023, 2024, 2025]):
        rate = np.clip(
            baseline
            + 3 * year_offset
            + rng.normal(0, 50 / np.sqrt(student_counts + 4)),
            0,
            100,
        )
        scorecards = {
            YEAR: year,
            MUNICIPALITY: [f"{i:07}" for i in range(num_municipalities)],
            "avaliados": student_counts,
            RATE: rate,
            DEFICIT: rate - target - 3 * year_offset,
            PARTICIPATION: rng.choice([70.0, 95.0], num_municipalities)
            + rng.normal(0, 2, num_municipalities),
            SCORE: 700 + baseline + rng.normal(0, 3, num_municipalities),
            "gap_rede": rng.normal(0, 5, num_municipalities),
        }
        yearly_scorecards.append(pd.DataFrame(scorecards))
    scorecards = pd.concat(yearly_scorecards, ignore_index=True)
    for columns, null_fraction in [
        ([RATE, DEFICIT], 0.05),
        (["gap_rede"], 0.5),
        ([PARTICIPATION], 0.1),
    ]:
        scorecards.loc[rng.random(len(scorecards)) < null_fraction, columns] = np.nan
    return scorecards


def to_spark(spark, scorecards):
    ddl = f"{YEAR} int, {MUNICIPALITY} string, avaliados bigint, " + ", ".join(
        f"{name} double" for name in MEASURES
    )
    pdf = scorecards[[YEAR, MUNICIPALITY, "avaliados", *MEASURES]].astype(object)
    return create_df(spark, ddl, pdf.where(pdf.notna(), None).itertuples(index=False))


def collect_by_municipality(df):
    return df.toArrow().to_pandas().set_index(MUNICIPALITY).sort_index()


def get_scorecards_for_year(scorecards, year):
    return (
        scorecards[scorecards[YEAR] == year]
        .dropna(subset=DEFICIT)
        .set_index(MUNICIPALITY)
    )


def compute_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def standardize_features(scorecards):
    features = get_scorecards_for_year(scorecards, 2024)[list(clusters.FEATURES)]
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def make_duplicate_scorecards(distinct_rates):
    """Build 30 scorecards per rate, with all features except rate and deficit constant or missing."""
    rates = np.repeat(distinct_rates, 30).astype(float)
    scorecards = pd.DataFrame(
        {
            YEAR: 2024,
            MUNICIPALITY: map(str, range(len(rates))),
            RATE: rates,
            DEFICIT: rates - 60,
        }
    )
    return scorecards.assign(
        avaliados=10, gap_rede=np.nan, **{PARTICIPATION: 90.1, SCORE: 700.0}
    )


@pytest.fixture(scope="module")
def cards():
    return generate_scorecards(1_500)


def test_attainment_forecasts_are_calibrated_and_outperform_deficit_baseline(
    spark, cards
):
    predictions, weights = forecast.forecast_attainment(to_spark(spark, cards), 2024)
    predictions = collect_by_municipality(predictions)
    deficits = get_scorecards_for_year(cards, 2024)[DEFICIT]
    assert predictions.index.equals(deficits.index)
    assert predictions.probabilidade.between(0, 1).all()

    labelled = predictions.dropna(subset="atingiu")
    labels = labelled.atingiu.astype(bool)
    assert len(labelled) < len(predictions)
    assert compute_auc(labels, labelled.probabilidade) > compute_auc(
        labels, deficits[labelled.index]
    )
    assert labelled.probabilidade.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert max(weights, key=weights.get) == DEFICIT


def test_rate_forecasts_outperform_naive_baselines_without_label_leakage(spark, cards):
    predictions = collect_by_municipality(
        forecast.forecast_rate(to_spark(spark, cards), 2024).predictions
    )
    labelled = predictions.dropna(subset="taxa_2025")

    def compute_weighted_mse(predicted):
        return np.average((labelled.taxa_2025 - predicted) ** 2, weights=labelled.peso)

    assert (
        predictions.taxa_prevista.between(0, 100).all() and predictions.peso.min() == 1
    )
    assert compute_weighted_mse(labelled.taxa_prevista) < 0.7 * min(
        compute_weighted_mse(labelled.taxa_2024),
        compute_weighted_mse(labelled.taxa_2025.mean()),
    )

    max_weight_id = labelled.peso.idxmax()
    perturbed_scorecards = cards.copy()
    perturbed_scorecards.loc[
        (cards[YEAR] == 2025) & (cards[MUNICIPALITY] == max_weight_id), list(MEASURES)
    ] = 0.0
    perturbed_predictions = collect_by_municipality(
        forecast.forecast_rate(to_spark(spark, perturbed_scorecards), 2024).predictions
    )
    abs_diff = (perturbed_predictions.taxa_prevista - predictions.taxa_prevista).abs()
    assert abs_diff[max_weight_id] < 1e-9 < abs_diff.median()


def test_forecasts_fall_back_to_baselines_without_training_labels(spark, cards):
    single_year_df = to_spark(spark, cards[cards[YEAR] == 2024])
    assert set(
        collect_by_municipality(
            forecast.forecast_attainment(single_year_df, 2024).predictions
        ).probabilidade
    ) == {0.5}
    rates = collect_by_municipality(
        forecast.forecast_rate(single_year_df, 2024).predictions
    )
    assert rates.taxa_prevista.equals(rates.taxa_2024)


def test_forecasts_handle_constant_features_and_perfect_separation(spark):
    scorecards_2024 = make_duplicate_scorecards([40, 80])
    scorecard_df = to_spark(
        spark,
        pd.concat(
            [
                scorecards_2024,
                make_duplicate_scorecards([45, 81]).assign(**{YEAR: 2025}),
            ]
        ),
    )
    attainment = collect_by_municipality(
        forecast.forecast_attainment(scorecard_df, 2024).predictions
    )
    rates = collect_by_municipality(
        forecast.forecast_rate(scorecard_df, 2024).predictions
    )
    assert attainment.previsto.equals(attainment.atingiu)
    assert np.allclose(rates.taxa_prevista, rates.taxa_2025, atol=0.1)


def test_clusters_converge_and_are_numbered_by_worst_deficit_first(spark, cards):
    members, profiles_df = clusters.cluster_by_vulnerability(
        to_spark(spark, cards), 2024, 3
    )
    members = collect_by_municipality(members)
    points = standardize_features(cards)
    centroids = points.groupby(members.grupo).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids[DEFICIT].is_monotonic_increasing
    )
    assert np.allclose(
        members.distancia, distances[np.arange(len(points)), members.grupo - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == members.grupo) >= 0.99
    groups = get_scorecards_for_year(cards, 2024)[list(clusters.FEATURES)].groupby(
        members.grupo
    )
    assert_rows_equal(
        profiles_df,
        [(cluster_id, len(group), *group.mean()) for cluster_id, group in groups],
    )


def test_each_hierarchy_level_splits_one_cluster_and_reports_inertia(spark, cards):
    levels = collect_by_municipality(
        clusters.build_vulnerability_hierarchy(to_spark(spark, cards), 2024, 8)
    )
    points = standardize_features(cards)
    assignments = levels.pivot(columns="k", values="grupo")
    inertias = [
        ((points - points.groupby(assignments[k]).transform("mean")) ** 2).sum().sum()
        for k in range(1, 9)
    ]

    for k in range(2, 9):
        assert set(assignments[k]) == set(range(1, k + 1))
        assert (assignments.groupby(k)[k - 1].nunique() == 1).all()
    assert np.allclose(levels.inercia, np.array(inertias)[levels.k - 1])
    assert (
        inertias == sorted(inertias, reverse=True) and inertias[-1] < 0.5 * inertias[0]
    )


@pytest.mark.parametrize("points", [[], [50], [50, 70]])
def test_cluster_count_never_exceeds_distinct_points(spark, points):
    scorecard_df = to_spark(spark, make_duplicate_scorecards(points))
    members_df = clusters.cluster_by_vulnerability(scorecard_df, 2024, 3).members
    cluster_ids = range(1, len(points) + 1)
    assert_rows_equal(
        members_df.select("grupo", "distancia"),
        [(cluster_id, 0) for cluster_id in cluster_ids] * 30,
    )
    levels_df = (
        clusters.build_vulnerability_hierarchy(scorecard_df, 2024, 8)
        .select("k", "grupo")
        .distinct()
    )
    assert_rows_equal(
        levels_df,
        [(k, cluster_id) for k in cluster_ids for cluster_id in range(1, k + 1)],
    )


def test_trajectories_are_clipped_to_valid_rates_and_use_latest_non_null_target(spark):
    rows = [
        (2023, "steady", 50, 99),
        (2025, "steady", 52, 57),
        (2025, "steady", None, 56),
        (2026, "steady", None, None),
        (2023, "steep", 10, None),
        (2024, "steep", 40, None),
        (2024, "one year", 60, 80),
    ]
    columns = (YEAR, MUNICIPALITY, RATE, "meta_alfabetizacao_2030")
    targets_df = create_table_df(spark, tables.MUNICIPAL_TARGETS, load(columns, *rows))
    assert_rows_equal(
        trend.project_trajectories(targets_df, 2030),
        [("steady", 2, 1, 57, 57, True), ("steep", 2, 30, 100, None, None)],
    )


def test_cross_fit_applies_sample_weights_on_small_dataset(spark):
    rows = [(f"m{i}", 1, *((10, 1_000) if i % 2 else (0, 1))) for i in range(15)]
    training_df = create_df(
        spark, "key string, x double, label double, weight double", rows
    )
    assert all(
        row.score > 9.9
        for row in cross_fit(
            training_df, "key", ["x"], ModelFamily.VALUE
        ).scored.collect()
    )
