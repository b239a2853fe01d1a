"""Model tests that train on synthetic data with known patterns and evaluate on held-out rows."""

import random
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cloakroom import DeidSpec, JobConfig
from cloakroom.learning import advice
from cloakroom.learning.classifier import Classifier
from cloakroom.learning.matching import Matcher
from cloakroom.learning.regression import GroupedRegression
from cloakroom.operators.joins import union_all
from tests.support import table, collect_values


def test_classifier_uses_predictive_feature_and_ignores_noise(spark, any_limits):
    rng = random.Random(4)
    label_by_ward = {None: "a", 1: "b", 2: "c", 3: "a"}
    wards = [rng.choice(list(label_by_ward)) for _ in range(900)]
    rows = [
        (
            n,
            ward,
            rng.randrange(200),
            label_by_ward[ward] if rng.random() < 0.7 else rng.choice("abc"),
        )
        for n, ward in enumerate(wards)
    ]
    df = table(
        spark, "n int, ward int, noise int, label string", [*rows, (900, 99, -1, None)]
    )
    model = Classifier.fit(df.filter("n < 600"), ["ward", "noise"], "label")
    predictions = collect_values(model.predict(df.filter("n >= 600"), "guess"), "guess")
    assert predictions == [*[label_by_ward[ward] for ward in wards[600:]], "a"]


def test_models_fit_on_empty_data_predict_defaults(spark):
    df = table(spark, "n int, x int, label string, y double", [(0, 1, "a", 2.0)])
    classifier = Classifier.fit(df.limit(0), ["x"], "label")
    regression = GroupedRegression.fit(df.limit(0), "label", [F.col("x")], "y")
    assert collect_values(classifier.predict(df, "v")) == [None]
    assert collect_values(regression.predict(df, "v")) == [0.0]


def test_regression_recovers_slopes_and_intercepts(spark):
    rng = random.Random(5)
    intercepts = {None: 100, 1: 500, 2: 900}
    train_rows = [
        (0, group, x, intercepts[group] + 3 * x + rng.gauss(0, 1))
        for group in intercepts
        for x in range(60)
    ]
    schema = "n int, group int, x int, y double"
    features = [F.col("x"), F.lit(7)]
    model = GroupedRegression.fit(
        table(spark, schema, train_rows), "group", features, "y"
    )
    test_df = table(
        spark, schema, [(0, None, 100, None), (1, 2, -10, None), (2, 77, 0, None)]
    )
    assert collect_values(model.predict(test_df, "v")) == pytest.approx(
        [400, 870, 500], abs=2
    )


def test_matcher_selects_top_scoring_candidate_and_meets_accuracy_threshold(
    spark, any_limits
):
    rng = random.Random(6)

    def add_noise(value):
        return None if rng.random() < 0.15 else value + rng.choice([-1, 0, 0, 0, 0, 1])

    visits = [
        (
            n,
            n % 2,
            date(2024, 1, 1) + timedelta(rng.randrange(90)),
            *rng.sample(range(40), 2),
        )
        for n in range(400)
    ]
    records = [
        (n, n, site, day + timedelta(rng.randint(-5, 5)), add_noise(a), add_noise(b))
        for n, site, day, a, b in visits
    ]
    records += [
        (400, 0, None, date(2024, 1, 9), 1, 1),
        (401, 0, 0, date(2030, 1, 1), 1, 1),
    ]
    schema = "who long, site int, seen date, a long, b long"
    released_df = table(spark, schema, visits)
    known_df = table(spark, f"record int, {schema}", records)
    matcher = Matcher("record", "who", "site", "seen", reach=5, features=["a", "b"])
    matcher = matcher.fit(known_df.filter("record < 200"), released_df)
    matches = dict(
        matcher.predict(
            known_df.filter("record >= 200").drop("who"), released_df
        ).collect()
    )

    def score_pair(record, visit):
        days_apart = abs((record[3] - visit[2]).days)
        if record[2] != visit[1] or days_apart > 5:
            return float("-inf")
        return matcher.day_weights[days_apart] + sum(
            matcher.weights[feature][visit_value - record_value + 1]
            for feature, record_value, visit_value in zip(
                "ab", record[4:], visit[3:], strict=True
            )
            if record_value is not None and abs(visit_value - record_value) <= 1
        )

    assert sorted(matches) == list(range(200, 400))
    for record_id, person_id in matches.items():
        best_score = max(score_pair(records[record_id], visit) for visit in visits)
        assert score_pair(records[record_id], visits[person_id]) == pytest.approx(
            best_score
        )
    assert (
        fmean(record_id == person_id for record_id, person_id in matches.items()) > 0.7
    )


def test_suggested_rules_for_unseen_table_use_only_valid_configs(spark):
    def create_df(**expressions):
        return spark.range(200).selectExpr(*expressions.values()).toDF(*expressions)

    date_expr = "date_from_unix_date(int(id))"
    category_expr = "string(id % 3)"
    known_tables = {
        "raw.visits": create_df(
            person_id="id", visit_date=date_expr, cost="id * 5D", ward=category_expr
        ),
        "raw.bills": create_df(
            payer_id="id", paid_date=date_expr, amount="id * 50D", status=category_expr
        ),
    }
    unseen_df = create_df(
        member_id="id", start_date=date_expr, dose="id * 500D", route=category_expr
    )
    specs = [
        (
            "raw.visits",
            DeidSpec(["person_id"], ["visit_date"], (9, -9), bucketed={"cost": 100}),
        ),
        (
            "raw.bills",
            DeidSpec(["payer_id"], ["paid_date"], (-9, 9), bucketed={"amount": 1000}),
        ),
        *[("raw.visits", DeidSpec(removed=["person_id", "visit_date", "misspelt"]))]
        * 5,
    ]
    configs_df = union_all(
        JobConfig(name, "a.b", "a.c", spec)
        .to_table(spark)
        .withColumn("name", F.lit(str(i)))
        for i, (name, spec) in enumerate(specs)
    )
    column_profiles = advice.describe_columns({**known_tables, "raw.doses": unseen_df})
    schemas = {name: df.schema for name, df in known_tables.items()}
    spec = advice.build_draft_spec(
        advice.suggest_rules(configs_df, "name", schemas, column_profiles, "raw.doses")
    )
    assert spec == DeidSpec(
        ["member_id"], ["start_date"], (-9, 9), [], {"dose": 10_000}
    )
