"""End-to-end tests for the sampling, sketch and model queries, on datasets small enough to verify by hand."""

import math
import random

import pytest

from cartilha import tables
from cartilha.models.forecast import FEATURES
from cartilha.queries import models, profiles, pupils
from cartilha.tables import MUNICIPALITY, YEAR
from tests import example
from tests.builders import write_archive
from tests.comparison import assert_rows_equal
from tests.example import ALFA, BETA, DELTA, GAMA, TARGET_COLUMNS, load


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the example dataset plus a 2025 result for Alfa only, a duplicate target row and one with a null ID."""
    extra_targets = load(
        (YEAR, MUNICIPALITY, *TARGET_COLUMNS),
        (2025, ALFA, 71, 66, 70, 90),
        (2024, ALFA, 60, 66, 70, 85),
        (2024, None, 10, 66, 70, 85),
    )
    targets = example.SOURCES[tables.MUNICIPAL_TARGETS] + extra_targets
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        example.SOURCES | {tables.MUNICIPAL_TARGETS: targets},
    )


def test_sample_larger_than_crosswalk_returns_each_code_once(spark, data_dir):
    assert_rows_equal(
        profiles.sample_keys(spark, data_dir), [[ALFA], [BETA], [GAMA], [DELTA]]
    )


def test_student_sketches_are_exact_on_small_dataset(spark, data_dir):
    assert_rows_equal(
        pupils.approx_score_quartiles(spark, data_dir),
        [(2024, 3, 5, 703, 743, 800, 800, 800), (2024, 2, 1, *[742.5] * 5)],
    )
    assert_rows_equal(
        pupils.approx_distinct_profile(spark, data_dir),
        [
            (2024, "id_aluno", 7, 7),
            (2024, "id_escola", 0, 0),
            (2024, MUNICIPALITY, 7, 3),
        ],
    )


def test_single_label_affects_predictions_only_for_other_municipality(spark, data_dir):
    assert_rows_equal(
        models.target_attainment_classifier(spark, data_dir),
        [(ALFA, True, 0.5, True), (DELTA, None, 2 / 3, True)],
    )
    assert_rows_equal(
        models.next_year_rate_regression(spark, data_dir),
        [(ALFA, 60, 71, 3, 60), (DELTA, 72, None, 1, 83)],
    )
    assert_rows_equal(
        models.attainment_feature_weights(spark, data_dir),
        [(name, 0) for name in FEATURES],
    )


def test_forecasts_recover_known_linear_relationship(spark, tmp_path):
    # Synthetic municipalities whose rate rises one point for each point of participation above 90.
    rng, targets = random.Random(5), []
    for i in range(120):
        rate = rng.uniform(40, 80)
        participation = rng.uniform(80, 100)
        targets += [(2024, f"11{i:05}", rate, 58, 60, participation)]
        targets += [(2025, f"11{i:05}", rate + participation - 90, 58, 60, 90)]
    archive = write_archive(
        tmp_path,
        example.SOURCES
        | {
            tables.MUNICIPAL_TARGETS: load(
                (YEAR, MUNICIPALITY, *TARGET_COLUMNS), *targets
            )
        },
    )

    rates = models.next_year_rate_regression(spark, archive).collect()
    assert len(rates) == 120 and all(
        abs(row.taxa_prevista - row.taxa_2025) < 0.2 for row in rates
    )
    attainment = models.target_attainment_classifier(spark, archive).collect()
    assert sum(row.previsto == row.atingiu for row in attainment) > 110
    weights = dict(models.attainment_feature_weights(spark, archive).collect())
    assert (
        min(weights[tables.RATE], weights[tables.PARTICIPATION]) > 1
        and abs(weights[tables.SCORE]) < 1e-6
    )


def test_two_municipalities_form_two_clusters(spark, data_dir):
    assert_rows_equal(
        models.vulnerability_clusters(spark, data_dir), [(ALFA, 1, 0), (DELTA, 2, 0)]
    )
    assert_rows_equal(
        models.vulnerability_profiles(spark, data_dir),
        [(1, 1, 60, -6, 85, 10), (2, 1, 72, 2, 84.75, None)],
    )
    # Each municipality is one standard deviation from the mean on the three features that are non-null for both.
    total_inertia = 2 * math.hypot(1, 1, 1) ** 2
    assert_rows_equal(
        models.vulnerability_cluster_hierarchy(spark, data_dir),
        [
            (ALFA, 1, 1, total_inertia),
            (DELTA, 1, 1, total_inertia),
            (ALFA, 2, 1, 0),
            (DELTA, 2, 2, 0),
        ],
    )
