"""Tests that trained models beat simple baselines on held-out names and satisfy their invariants."""

import numpy as np
import pandas as pd
import pytest

from rollbook.definitions import inline_subqueries
from rollbook.plans.models import names
from rollbook.plans.models.calibration import recalibrate_probability
from rollbook.plans.models.segments import segment_states, state_segments
from rollbook.sources.tables import Table
from tests.building import make_df, with_row_ids
from tests.comparing import assert_same_rows, open_dataset, collect_tuples


def fetch(data_dir, query):
    with open_dataset(data_dir) as connection:
        return connection.sql(inline_subqueries(query)).df()


def get_train_test_rows(data_dir, predictions, target):
    """Return the training rows and the scored records whose name pair is absent from the people table."""
    select_template = f"first_name, last_name, {target} AS target FROM {{}} WHERE first_name NOT NULL AND last_name NOT NULL"
    people = fetch(data_dir, f"SELECT {select_template.format('people')}")
    records = fetch(
        data_dir, f"SELECT record_id, {select_template.format('feed_records')}"
    )
    scored = predictions.toPandas()
    assert sorted(scored.record_id) == sorted(records.record_id)

    records = records.merge(scored)
    assert (
        records.groupby(["first_name", "last_name"])[scored.columns[1:]].nunique() == 1
    ).all(axis=None)
    seen_pairs = set(zip(people.first_name, people.last_name))
    holdout_mask = [
        pair not in seen_pairs for pair in zip(records.first_name, records.last_name)
    ]
    return people.dropna(), records[holdout_mask].dropna(subset="target")


def most_common_target_by_feature(targets, feature_values):
    return pd.crosstab(feature_values, targets).idxmax(axis=1)


def test_gender_model_beats_first_name_and_last_letter_baselines(spark, medium_dir):
    target = "CASE WHEN lower(gender) IN ('female', 'male') THEN lower(gender) END"
    train, test = get_train_test_rows(
        medium_dir, names.name_gender_model(spark, medium_dir), target
    )
    assert (
        test.p_female.between(0, 1).all()
        and ((test.p_female >= 0.5) == (test.predicted_gender == "female")).all()
    )
    for get_feature in (lambda df: df.first_name, lambda df: df.first_name.str[-1:]):
        baseline = (
            get_feature(test)
            .map(most_common_target_by_feature(train.target, get_feature(train)))
            .fillna("female")
        )
        assert (test.predicted_gender == test.target).mean() > (
            baseline == test.target
        ).mean()


def test_nationality_model_beats_last_name_baseline(spark, medium_dir):
    train, test = get_train_test_rows(
        medium_dir, names.name_nationality_model(spark, medium_dir), "nationality"
    )
    assert (
        test.confidence.between(0, 1).all()
        and test.predicted_nationality.isin(train.target).all()
    )
    baseline = test.last_name.map(
        most_common_target_by_feature(train.target, train.last_name)
    ).fillna(train.target.mode()[0])
    assert (test.predicted_nationality == test.target).mean() > (
        baseline == test.target
    ).mean()


def test_age_model_beats_global_mean_and_first_name_mean_baselines(spark, medium_dir):
    target = "CASE WHEN age BETWEEN 0 AND 120 THEN age::DOUBLE END"
    train, test = get_train_test_rows(
        medium_dir, names.name_age_model(spark, medium_dir), target
    )
    assert test.predicted_age.between(0, 120).all()
    global_mean = train.target.mean()
    for baseline in (
        global_mean,
        test.first_name.map(train.groupby("first_name").target.mean()).fillna(
            global_mean
        ),
    ):
        assert (test.predicted_age - test.target).abs().mean() < (
            test.target - baseline
        ).abs().mean()


def make_people_df(spark, columns, rows):
    return make_df(
        spark, "people", with_row_ids([dict(zip(columns, row)) for row in rows])
    ).select(*columns)


def test_saved_model_is_evaluated_on_unseen_name_pairs_only(spark, tmp_path):
    columns = ("first_name", "last_name", "gender")
    people = make_people_df(
        spark,
        columns,
        [("Ana", "Li", "FEMALE"), ("Bob", "Li", "male"), ("Cy", "Li", "other")],
    )
    records = [
        ("Ana", "Li", "male"),
        ("Eva", "Li", "female"),
        ("Rob", "", "female"),
        ("", "", None),
        (None, "", ""),
    ]
    names.GenderModel(spark, str(tmp_path)).train(people)

    reloaded_model = names.GenderModel(spark, str(tmp_path))
    scored = reloaded_model.score(make_people_df(spark, columns, records))
    expected = [("Ana", "female"), ("Eva", "female"), ("Rob", "male"), ("", "female")]
    assert_same_rows(scored.select("first_name", "predicted_gender"), expected)
    assert reloaded_model.evaluate(scored, people) == (2, 0.5)
    assert collect_tuples(names.GenderModel(spark, str(tmp_path)).evaluations()) == [
        (2, "accuracy", 2, 0.5)
    ]


def test_frequent_last_name_outweighs_first_name(spark, tmp_path):
    columns = ("first_name", "last_name", "nationality")
    model = names.NationalityModel(spark, str(tmp_path))
    rows = (
        [("Bo", "Li", "AA")] * 6 + [("Ana", "Sol", "BB")] * 40 + [("", "", "CC")] * 54
    )
    model.train(make_people_df(spark, columns, rows))
    scored = model.score(
        make_people_df(
            spark, columns[:2], [("Ana", "Li"), ("Ana", "New"), ("New", "New")]
        )
    )
    expected = [
        ("Ana", "Li", "AA", (6 + 4 * (4 * 0.06) / 44) / 10),
        ("Ana", "New", "BB", (40 + 4 * 0.4) / 44),
        ("New", "New", "CC", 0.54),
    ]
    assert_same_rows(scored, expected)


@pytest.mark.parametrize(
    "kind, expected",
    [
        (names.GenderModel, (0.5, "female")),
        (names.NationalityModel, (None, None)),
        (names.AgeModel, (None,)),
    ],
)
def test_model_returns_defaults_without_labelled_training_rows(
    spark, tmp_path, kind, expected
):
    unlabelled = make_people_df(
        spark, ("first_name", "last_name", kind.attribute), [("Ana", "Li", None)]
    )
    model = kind(spark, str(tmp_path))
    model.train(unlabelled)
    assert collect_tuples(model.score(unlabelled).select(*model.outputs())) == [
        expected
    ]


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_recalibration_is_optimal_isotonic_fit(
    spark, request, as_on_a_cluster, dataset
):
    data_dir = request.getfixturevalue(dataset)
    curve = fetch(data_dir, "SELECT * FROM confidence_cutoff_curve ORDER BY cutoff")
    trials, hits = (
        -np.diff(curve[column], append=0) for column in ("kept", "kept_correct")
    )
    fit = (
        recalibrate_probability(spark, data_dir)
        .toPandas()
        .sort_values("stated_probability")
    )
    assert list(fit.stated_probability) == list(curve.cutoff) and list(
        fit.record_count
    ) == list(trials)

    # The fit is optimal iff the cumulative residuals are non-negative and are zero wherever the fit increases.
    cum_residuals = np.cumsum(hits - trials * fit.fitted_probability.to_numpy())
    steps = np.diff(fit.fitted_probability, append=2)
    assert (
        (steps >= 0).all()
        and (cum_residuals > -1e-6).all()
        and np.allclose(cum_residuals[steps > 0], 0, atol=1e-6)
    )


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_each_state_is_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    people = fetch(
        data_dir, "SELECT state, age FROM people WHERE state NOT NULL AND age NOT NULL"
    )
    counts = pd.crosstab(people.state, np.digitize(people.age, [30, 45, 60, 75]))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    states = state_segments(spark, data_dir).toPandas().set_index("state").sort_index()
    assert states.people_count.to_dict() == counts.sum(axis=1).to_dict() and set(
        states.segment
    ) == {1, 2, 3, 4, 5}

    centroids = profiles.groupby(states.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        states.distance,
        distances[range(len(states)), states.segment - 1],
        rtol=0,
        atol=1e-9,
    )
    assert (states.distance <= distances.min(axis=1) + 0.01).all()


def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path):
    people = make_people_df(
        spark,
        ("state", "age"),
        [("a", 29), ("b", -1), ("c", 75), ("d", None), (None, 50)],
    )
    centroid_table = Table(spark, str(tmp_path))
    assert_same_rows(
        segment_states(people, centroid_table),
        [("c", 1, 1, 0.0), ("a", 1, 2, 0.0), ("b", 1, 2, 0.0)],
    )
    assert_same_rows(
        centroid_table.read(),
        [(1, [0.0, 0.0, 0.0, 0.0, 1.0]), (2, [1.0, 0.0, 0.0, 0.0, 0.0])],
    )
