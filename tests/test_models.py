"""Tests that models outperform their baselines on the holdout set without data leakage."""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import by_hand
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows
from timepoint.functions.clock import add_seconds
from timepoint.models.day_profiles import cluster_curves
from timepoint.models.delay_shapes import cluster_profiles
from timepoint.models.downstream_delay import predict_final_delay
from timepoint.models.route_forecast import forecast_route_delay
from timepoint.models.runs import predict_late_runs
from timepoint.operators.visits import observed_visits, summarise_runs
from timepoint.plans.study import AnalysisContext
from timepoint.sources.scratch import materialize
from timepoint.tables import ARRIVALS

HOLDOUT_START_DATE = date(2024, 3, 21)
QUERIES = [
    "predict_downstream_delay",
    "predict_late_runs",
    "forecast_route_delay",
    "cluster_delay_shapes",
    "cluster_route_day_profiles",
]


class Scenario:
    def __init__(self, results, folder, name):
        self.result = lambda query: results.get(query, name)
        # Delays in the "odd" dataset are pure noise, so there is no signal to learn.
        self.learnable = name != "odd"
        self.visits = sorted(
            reference_sql_rows(folder, "route_delays"), key=lambda visit: visit[:4]
        )
        self.runs = by_hand.group_by_prefix(
            [(*visit[:4], visit[7]) for visit in self.visits], 3
        )


@pytest.fixture(scope="module", params=["odd", "small", "medium"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def case(results, folders, tables):
    return Scenario(results, folders[tables], tables)


def test_predict_downstream_delay(case):
    result = case.result("predict_downstream_delay")
    holdout_examples = [
        (*run_key, *visit, visits[-1][1])
        for run_key, visits in case.runs.items()
        if run_key[1] >= HOLDOUT_START_DATE
        for visit in visits[:-1]
    ]
    assert_same_rows(result.drop_columns("predicted_delay"), holdout_examples)
    model_mae = fmean(
        abs(predicted - final) for *_, final, predicted in collect_rows(result)
    )
    baseline_mae = fmean(
        abs(current - final) for *_, current, final in holdout_examples
    )
    assert model_mae < (0.9 if case.learnable else 1.2) * baseline_mae


def test_predict_late_runs(case):
    result = case.result("predict_late_runs")
    outcomes = [
        (*run_key, visits[-1][1] > 300) for run_key, visits in case.runs.items()
    ]
    assert_same_rows(
        result.drop_columns("late_probability"),
        [o for o in outcomes if o[1] >= HOLDOUT_START_DATE],
    )
    base_rate = fmean(
        outcome[3] for outcome in outcomes if outcome[1] < HOLDOUT_START_DATE
    )
    assert all(0 <= probability <= 1 for *_, probability in collect_rows(result))
    model_brier_score = fmean(
        (probability - is_late) ** 2
        for *_, is_late, probability in collect_rows(result)
    )
    baseline_brier_score = fmean(
        (base_rate - is_late) ** 2 for *_, is_late, _ in collect_rows(result)
    )
    assert model_brier_score < (0.95 if case.learnable else 1.3) * baseline_brier_score


def test_forecast_route_delay(case):
    result = case.result("forecast_route_delay")
    daily_delays = by_hand.group_by_prefix(
        [(v[0], v[9], v[1], v[7]) for v in case.visits if v[9] is not None], 3
    )
    means = {
        key: fmean(delay for (delay,) in daily_delays[key])
        for key in sorted(daily_delays)
    }
    last_means = {
        key[:2]: mean for key, mean in means.items() if key[2] < HOLDOUT_START_DATE
    }
    expected = [
        (*key, mean)
        for key, mean in means.items()
        if key[2] >= HOLDOUT_START_DATE and key[:2] in last_means
    ]
    assert_same_rows(result.drop_columns("forecast_delay"), expected)
    model_mae = fmean(
        abs(forecast - mean) for *_, mean, forecast in collect_rows(result)
    )
    assert model_mae < fmean(abs(last_means[row[:2]] - row[3]) for row in expected)


@pytest.mark.parametrize("tables", ["odd"], indirect=True)
def test_predictions_have_no_future_data_leakage(spark, results, folders, tables):
    context = AnalysisContext(spark, folders[tables])
    planned_df = context.planned_visits(routes=True)
    visits_df = context.visits()
    # An arrival shifted up to an hour past its scheduled time still joins to the same row.
    should_shift = expr(f"archive_date >= '{HOLDOUT_START_DATE}' AND stop_sequence > 2")
    shifted_time = when(should_shift, add_seconds("arrival_time", lit(3600))).otherwise(
        col("actual_arrival_time")
    )
    arrivals_df = materialize(
        ARRIVALS.conform(visits_df.withColumn("actual_arrival_time", shifted_time))
    )
    shifted_visits_df = observed_visits(arrivals_df, planned_df, None)

    def assert_unchanged(evaluation, query, label_col, predicate=lambda row: True):
        original = results.get(query, tables)
        expected = filter(predicate, collect_rows(original.drop_columns(label_col)))
        assert sorted(
            filter(predicate, collect_rows(evaluation.predictions.drop(label_col)))
        ) == sorted(expected)
        assert sorted(collect_rows(evaluation.predictions)) != sorted(
            collect_rows(original)
        )

    final_delay_eval = predict_final_delay(arrivals_df, planned_df, HOLDOUT_START_DATE)
    assert_unchanged(
        final_delay_eval,
        "predict_downstream_delay",
        "final_delay",
        lambda row: row[3] <= 2,
    )
    late_runs_eval = predict_late_runs(
        summarise_runs(shifted_visits_df), HOLDOUT_START_DATE
    )
    assert_unchanged(late_runs_eval, "predict_late_runs", "ended_late")
    assert_unchanged(
        forecast_route_delay(shifted_visits_df, HOLDOUT_START_DATE),
        "forecast_route_delay",
        "mean_delay",
    )


def test_final_delay_falls_back_to_baseline_without_training_data(spark, folders):
    context = AnalysisContext(spark, folders["odd"])
    evaluation = predict_final_delay(
        context.arrivals, context.planned_visits(), date(2000, 1, 1)
    )
    assert evaluation.model_error == pytest.approx(evaluation.baseline_error)


def test_cluster_delay_shapes(case):
    result = case.result("cluster_delay_shapes")
    quarter_delays = defaultdict(lambda: [[], [], [], []])
    for (agency, _, trip_id), visits in case.runs.items():
        for position, (_, delay) in enumerate(visits if len(visits) >= 4 else []):
            quarter_delays[agency, trip_id][4 * position // len(visits)].append(delay)
    assert_same_rows(
        result.drop_columns("cluster_id"),
        [(*k, *map(fmean, q)) for k, q in quarter_delays.items()],
    )

    members = [(row[6], *row[2:6]) for row in collect_rows(result)]
    centroids = {
        n: list(map(fmean, zip(*points)))
        for (n,), points in by_hand.group_by_prefix(members, 1).items()
    }
    global_mean = list(map(fmean, zip(*members)))[1:]
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    assigned_distances = [math.dist(point, centroids[n]) for n, *point in members]
    nearest_distances = [
        min(math.dist(point, centroid) for centroid in centroids.values())
        for _, *point in members
    ]
    assert fmean(a <= b for a, b in zip(assigned_distances, nearest_distances)) >= 0.95
    if case.learnable:
        assert (
            sum(d**2 for d in assigned_distances)
            <= sum(math.dist(m[1:], global_mean) ** 2 for m in members) / 2
        )


@pytest.mark.parametrize("levels", [[], [0, 0, 7], [0] * 40 + [1, 1e3, 1e6, 1e9]])
def test_cluster_count_matches_distinct_profile_count(spark, levels):
    profiles_df = create_df(
        spark, "q1 double, q2 double, q3 double, q4 double", [(n,) * 4 for n in levels]
    )
    assignments = set(
        collect_rows(cluster_profiles(profiles_df).select("cluster_id", "q1"))
    )
    assert sorted(cluster_id for cluster_id, _ in assignments) == list(
        range(len(set(levels)))
    )


def test_clustering_raises_when_not_converged(spark):
    profiles_df = create_df(
        spark,
        "q1 double, q2 double, q3 double, q4 double",
        [(n,) * 4 for n in range(9)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(profiles_df, most_steps=2)


def test_cluster_route_day_profiles(case):
    result = case.result("cluster_route_day_profiles")
    hourly_delays = by_hand.group_by_prefix(
        [(v[0], v[9], v[5].hour, v[7]) for v in case.visits if v[9] is not None], 3
    )
    curves = defaultdict(list)
    for key in sorted(hourly_delays):
        curves[key[:2]].append(fmean(delay for (delay,) in hourly_delays[key]))
    assert_same_rows(
        result.select(range(3)), [(*route, curve) for route, curve in curves.items()]
    )

    assignments = {row[:2]: (row[3:5], row[5]) for row in collect_rows(result)}
    medoids = {medoid for medoid, _ in assignments.values()}
    assert len({tuple(curves[medoid]) for medoid in medoids}) == min(4, len(curves))
    assert all(assignments[medoid] == (medoid, 0) for medoid in medoids)
    dtw_distances = {
        m: {r: by_hand.dtw_distance(curves[r], curves[m]) for r in curves}
        for m in medoids
    }
    for route, (medoid, distance) in assignments.items():
        assert distance == pytest.approx(dtw_distances[medoid][route])
        assert distance == pytest.approx(
            min(dtw_distances[candidate][route] for candidate in medoids)
        )
    total_distance = sum(distance for _, distance in assignments.values())
    assert total_distance <= 0.9 * min(
        sum(distances.values()) for distances in dtw_distances.values()
    )


@pytest.mark.parametrize(
    "curves, centres", [([], 0), ([[1.0], [1.0], [1.0, 1.0], [5.0]], 3)]
)
def test_medoid_count_matches_distinct_curve_count(spark, curves, centres):
    routes = [("A", str(index), curve) for index, curve in enumerate(curves)]
    result_df = cluster_curves(
        create_df(spark, "agency string, route_id string, curve array<double>", routes)
    )
    medoid_by_route = {row[1]: row[4] for row in collect_rows(result_df)}
    assert (
        len(medoid_by_route) == len(curves)
        and len(set(medoid_by_route.values())) == centres
    )
    assert all(medoid_by_route[medoid] == medoid for medoid in medoid_by_route.values())
