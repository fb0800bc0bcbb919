"""Models outperform simple baselines on the holdout set, which never leaks into training."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from desklens import schema
from desklens.models import outcomes, routing
from desklens.models.forecast import forecast_volume
from desklens.models.holdout import held_out
from desklens.models.segments import segment_customers
from desklens.models.topics import extract_topics
from desklens.models.trait_model import TraitModel
from desklens.operators.enrich import enrich_tickets
from desklens.queries import models
from desklens.queries.inputs import ACCOUNTS, read_raw_tickets, table
from tests.builders import timestamp_at, frame, collect_sorted_rows, make_ticket

ALL_MODELS = [
    models.breach_risk_model,
    models.resolution_time_model,
    models.satisfaction_model,
    models.category_routing_model,
    models.customer_segments,
    models.ticket_volume_forecast,
    models.description_topics,
]


@pytest.fixture
def no_accounts(spark):
    return frame(spark, [], schema.CUSTOMER_ACCOUNT)


def collect_by_ticket(df) -> pd.DataFrame:
    rows = df.toArrow().to_pandas().set_index("ticket_id").sort_index()
    assert rows.index.is_unique
    assert list(rows.held_out) == [ticket_id[-1] in "05" for ticket_id in rows.index]
    return rows


def load_distinct_tickets(spark, data_dir) -> pd.DataFrame:
    return (
        read_raw_tickets(spark, data_dir)
        .toArrow()
        .to_pandas()
        .drop_duplicates("ticket_id")
    )


def generate_words(count: int) -> list[str]:
    return ["zq" + "".join(letters) for letters in product(ascii_lowercase, repeat=3)][
        :count
    ]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_breach_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    predictions = collect_by_ticket(models.breach_risk_model(spark, medium_dir))
    holdout = predictions[predictions.held_out]
    assert len(holdout) >= 1000
    assert compute_roc_auc(holdout.breached, holdout.risk) >= 0.65
    assert holdout.risk.mean() == pytest.approx(holdout.breached.mean(), abs=0.05)


def test_resolution_time_beats_median_baseline(spark, medium_dir):
    predictions = collect_by_ticket(models.resolution_time_model(spark, medium_dir))
    labeled = predictions[predictions.resolution_time_hours >= 0]
    train_median = labeled.resolution_time_hours[~labeled.held_out].median()
    holdout = labeled[labeled.held_out]
    mae = (holdout.predicted_hours - holdout.resolution_time_hours).abs().mean()
    assert mae <= 0.9 * (train_median - holdout.resolution_time_hours).abs().mean()


def test_satisfaction_beats_mean_baseline(spark, medium_dir):
    predictions = collect_by_ticket(models.satisfaction_model(spark, medium_dir))
    labeled = predictions[predictions.satisfaction_score.between(1, 5)]
    train_mean = labeled.satisfaction_score[~labeled.held_out].mean()
    holdout = labeled[labeled.held_out]
    error = np.linalg.norm(holdout.predicted_score - holdout.satisfaction_score)
    assert error <= 0.9 * np.linalg.norm(train_mean - holdout.satisfaction_score)


def test_routing_meets_accuracy_threshold(spark, medium_dir):
    predictions = collect_by_ticket(models.category_routing_model(spark, medium_dir))
    holdout = predictions[predictions.held_out & predictions.issue_category.notna()]
    assert (holdout.predicted_category == holdout.issue_category).mean() >= 0.7


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segmentation_converges_to_compact_clusters(spark, data_root, size):
    rows = models.customer_segments(spark, str(data_root / size)).toPandas()
    satisfaction = rows.avg_satisfaction.fillna(rows.avg_satisfaction.mean())
    features = np.column_stack(
        [rows.breach_share, satisfaction, np.log(rows.total_tickets)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[rows.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert ((features - centroids[rows.segment]) ** 2).sum() <= 0.65 * (
        features**2
    ).sum()


def test_forecast_beats_daily_mean_baseline(spark, medium_dir):
    forecast = models.ticket_volume_forecast(spark, medium_dir).toPandas()
    backtest = forecast[forecast.backtest].fillna({"issue_category": "(none)"})
    tickets = load_distinct_tickets(spark, medium_dir).dropna(subset="creation_date")
    dates = tickets.creation_date.dt.date
    train_counts = (
        tickets.issue_category[dates < backtest.day.min()]
        .fillna("(none)")
        .value_counts()
    )
    daily_means = backtest.issue_category.map(
        train_counts / (backtest.day.min() - dates.min()).days
    ).fillna(0)
    error = (backtest.forecast - backtest.actual).abs().sum()
    assert error <= 0.85 * (daily_means - backtest.actual).abs().sum()


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    def run_forecast(backtest_volume: int) -> pd.DataFrame:
        volumes = [(2 if day % 7 >= 5 else 10) for day in range(28)] + [
            backtest_volume
        ] * 14
        rows = [
            make_ticket(f"T-{day}-{i}", creation_date=timestamp_at(days=day))
            for day, volume in enumerate(volumes)
            for i in range(volume)
        ]
        outlier = make_ticket("T-OLD", creation_date=timestamp_at(days=-20_000))
        return (
            forecast_volume(frame(spark, [*rows, *rows[:30], outlier]))
            .orderBy("day")
            .toPandas()
        )

    low_volume = run_forecast(1)
    high_volume = run_forecast(20)
    assert list(low_volume.backtest) == [True] * 14 + [False] * 14
    assert list(low_volume.actual.fillna(-1)) == [1] * 14 + [-1] * 14
    assert list(low_volume.forecast[:14]) == pytest.approx(
        [10, 10, 10, 10, 10, 2, 2] * 2
    )
    assert list(high_volume.forecast[:14]) == pytest.approx(
        list(low_volume.forecast[:14])
    )
    assert (high_volume.forecast[14:] > low_volume.forecast[14:]).all()


def test_forecast_uses_multi_year_history(spark):
    rows = [
        make_ticket(f"T-{day}", creation_date=timestamp_at(days=day))
        for day in range(800)
    ]
    rows += [
        make_ticket(
            f"S-{day}", issue_category="Storage", creation_date=timestamp_at(days=day)
        )
        for day in range(100)
    ]
    forecast = (
        forecast_volume(frame(spark, rows))
        .toPandas()
        .groupby("issue_category")
        .forecast
    )
    assert 0 < forecast.min()["Storage"] <= forecast.max()["Storage"] < 100 / 800
    assert forecast.mean()["Billing"] == pytest.approx(1, abs=0.2)


def test_extract_topics_recovers_known_issues(spark):
    # Synthetic complaints that all share the same boilerplate greetings and closings.
    category_by_issue = {
        "refund missing": "Billing",
        "card declined": "Billing",
        "disk full": "Storage",
        "password rejected": "Login Issues",
    }
    greetings = ["Hello team, the", "Good morning, our"]
    closings = ["again, thanks", "so please help"]
    rows = [
        make_ticket(
            f"{issue}-{i}",
            issue_category=category,
            description=f"{greetings[i % 2]} {issue} {closings[i // 2 % 2]}",
            resolution_date=None if issue == "disk full" else timestamp_at(hours=1),
        )
        for issue, category in category_by_issue.items()
        for i in range(60)
    ]
    rows += [*rows[:9], make_ticket("BLANK", description="")]
    topics = extract_topics(enrich_tickets(frame(spark, rows)))
    assert collect_sorted_rows(
        topics, "topic", "main_category", "tickets", "breach_rate", "typical_words"
    ) == [
        (None, "Billing", 1, 100, None),
        ("card declined", "Billing", 60, 0, "card, declined"),
        ("disk full", "Storage", 60, 100, "disk, full"),
        ("password rejected", "Login Issues", 60, 0, "password, rejected"),
        ("refund missing", "Billing", 60, 0, "missing, refund"),
    ]


def test_issue_maps_to_one_topic_regardless_of_trailing_clause(spark):
    # Synthetic complaints, each followed by one of 30 filler clauses.
    category_by_issue = {"Token revoked": "Security", "Link flaps": "Networking"}
    rows = [
        make_ticket(
            f"{issue}-{filler}-{i}",
            issue_category=category_by_issue[issue],
            description=f"{issue}{[',', '.', ''][i % 3]} {filler} as before",
        )
        for issue, filler, i in product(
            category_by_issue, generate_words(30), range(24)
        )
    ]
    topics = extract_topics(enrich_tickets(frame(spark, rows)))
    assert collect_sorted_rows(topics, "topic", "tickets") == [
        ("link flaps", 720),
        ("token revoked", 720),
    ]


def test_extract_topics_scales_to_thousands_of_topics(spark, as_if_large):
    words = generate_words(2_100)
    rows = [
        make_ticket(
            f"{word}-{i}",
            issue_category=schema.CATEGORIES[n % 8],
            description=f"My {word}",
        )
        for n, word in enumerate(words)
        for i in range(8)
    ]
    topics = extract_topics(enrich_tickets(frame(spark, rows)))
    assert collect_sorted_rows(topics, "topic", "tickets") == [
        (word, 8) for word in words
    ]


def test_topics_are_more_granular_than_categories_and_cover_most_tickets(
    spark, medium_dir
):
    rows = models.description_topics(spark, medium_dir).toPandas()
    assert (
        rows.tickets.sum()
        == load_distinct_tickets(spark, medium_dir).description.count()
    )
    topics = rows.dropna(subset="topic")
    assert topics.share_pct.sum() >= 75
    assert all(
        (topics.main_category == category).sum() >= 2 for category in schema.CATEGORIES
    )


@pytest.mark.parametrize(
    ("build", "outcome_column", "altered"),
    [
        (outcomes.BreachRisk, "resolution_date", "creation_date"),
        (outcomes.ResolutionTime, "resolution_date", "creation_date"),
        (lambda _accounts: outcomes.Satisfaction(), "satisfaction_score", "1"),
    ],
    ids=["breach", "time", "score"],
)
def test_holdout_labels_do_not_affect_predictions(
    spark, small_dir, build, outcome_column, altered
):
    estimator = build(table(spark, small_dir, ACCOUNTS))
    tickets = read_raw_tickets(spark, small_dir)
    altered_outcome = when(held_out(), expr(altered)).otherwise(col(outcome_column))
    before = collect_by_ticket(estimator.fit_and_predict(tickets))
    after = collect_by_ticket(
        estimator.fit_and_predict(tickets.withColumn(outcome_column, altered_outcome))
    )
    assert not before.iloc[:, -2].equals(after.iloc[:, -2])
    np.testing.assert_allclose(before.iloc[:, -1], after.iloc[:, -1], rtol=1e-6)


def test_predictions_cover_edge_case_tickets_and_stay_in_range(
    spark, awkward_dir, either_size
):
    tickets = load_distinct_tickets(spark, awkward_dir)
    risk = collect_by_ticket(models.breach_risk_model(spark, awkward_dir)).risk
    assert (
        risk.between(0, 1).sum()
        == tickets.priority.isin(schema.PRIORITIES).sum()
        == len(risk)
    )
    hours = collect_by_ticket(
        models.resolution_time_model(spark, awkward_dir)
    ).predicted_hours
    assert hours.between(0, 1e6).sum() == len(tickets)
    scores = collect_by_ticket(
        models.satisfaction_model(spark, awkward_dir)
    ).predicted_score
    tickets_with_duration = tickets.dropna(subset=["creation_date", "resolution_date"])
    assert scores.between(1, 5).sum() == len(tickets_with_duration) == len(scores)


def test_identical_descriptions_route_to_same_known_category(spark, awkward_dir):
    tickets = load_distinct_tickets(spark, awkward_dir).dropna(subset="description")
    predictions = collect_by_ticket(
        models.category_routing_model(spark, awkward_dir)
    ).predicted_category
    assert sorted(predictions.index) == sorted(tickets.ticket_id)
    assert predictions.isin(tickets.issue_category.dropna()).all()
    assert (
        tickets.ticket_id.map(predictions).groupby(tickets.description).nunique() == 1
    ).all()


def test_routing_supports_hundreds_of_categories(spark, either_size):
    rows = [
        make_ticket(
            f"{word}-{i}", issue_category=word.upper(), description=f"Our {word} fails"
        )
        for word in generate_words(200)
        for i in range(5)
    ]
    rows += [
        make_ticket(f"T-{i}", description="Our invoice fails") for i in range(2_000)
    ]
    routed = collect_by_ticket(
        routing.route_tickets(
            frame(spark, rows), routing.fit_router(frame(spark, rows))
        )
    )
    assert len(routed) == len(rows)
    assert (routed.predicted_category == routed.issue_category).all()


def test_many_rare_categories_are_learned_without_degrading_frequent_ones(
    spark, no_accounts
):
    hours_by_category = {
        word: 1 + 99 * (i % 2) for i, word in enumerate(generate_words(600))
    }
    hours_by_category |= {"Billing": 1, "Storage": 100}
    rows = [
        make_ticket(
            f"{category}-{i}",
            issue_category=category,
            resolution_date=timestamp_at(hours=hours_by_category[category]),
        )
        for category in hours_by_category
        for i in range(2_000 if category in schema.CATEGORIES else 5)
    ]
    predictions = collect_by_ticket(
        outcomes.ResolutionTime(no_accounts).fit_and_predict(frame(spark, rows))
    )
    ratios = predictions.predicted_hours / predictions.resolution_time_hours
    assert ratios.between(0.5, 2).all()
    assert list(ratios[["Billing-0", "Storage-0"]]) == pytest.approx([1, 1], rel=0.02)


def test_category_without_tokens_does_not_affect_other_categories(spark):
    descriptions = {
        "Billing": "???",
        "Login Issues": "password rejected",
        "Storage": "disk full",
    }
    tickets = frame(
        spark,
        [
            make_ticket(c, issue_category=c, description=text)
            for c, text in descriptions.items()
        ],
    )
    routed = routing.route_tickets(tickets, routing.fit_router(tickets))
    assert collect_sorted_rows(routed, "issue_category", "predicted_category")[1:] == [
        ("Login Issues", "Login Issues"),
        ("Storage", "Storage"),
    ]


@pytest.mark.parametrize("query", ALL_MODELS)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_models_handle_empty_training_set(spark, no_accounts):
    tickets = frame(
        spark,
        [
            make_ticket(
                "T-5", resolution_date=timestamp_at(hours=1), satisfaction_score=4
            )
        ],
    )
    assert collect_sorted_rows(
        outcomes.BreachRisk(no_accounts).fit_and_predict(tickets), "risk"
    ) == [(0.5,)]
    assert collect_sorted_rows(outcomes.Satisfaction().fit_and_predict(tickets)) == [
        ("T-5", True, 4, None)
    ]
    routed = routing.route_tickets(tickets, routing.fit_router(tickets))
    assert collect_sorted_rows(routed) == [("T-5", True, "Billing", None)]


def test_models_handle_single_training_example(spark, no_accounts):
    tickets = frame(
        spark,
        [make_ticket("T-1", resolution_date=timestamp_at(hours=3)), make_ticket("T-5")],
    )
    predictions = collect_by_ticket(
        outcomes.ResolutionTime(no_accounts).fit_and_predict(tickets)
    )
    assert list(predictions.predicted_hours) == pytest.approx([3, 3])
    assert (
        collect_by_ticket(
            outcomes.BreachRisk(no_accounts).fit_and_predict(tickets)
        ).risk.max()
        < 0.01
    )
    routed = routing.route_tickets(tickets, routing.fit_router(tickets))
    assert collect_sorted_rows(routed, "predicted_category") == [("Billing",)] * 2
    assert collect_sorted_rows(
        segment_customers(enrich_tickets(tickets)), "segment"
    ) == [(0,)]


def test_breach_risk_equals_base_rate_for_identical_features(spark, no_accounts):
    within_sla = [
        make_ticket(f"T-{i}", resolution_date=timestamp_at(hours=1)) for i in (1, 2, 3)
    ]
    predictions = outcomes.BreachRisk(no_accounts).fit_and_predict(
        frame(spark, [*within_sla, make_ticket("T-4")])
    )
    assert list(collect_by_ticket(predictions).risk) == pytest.approx(
        [0.25] * 4, abs=0.01
    )


def test_predictions_are_unchanged_after_save_and_load(spark, small_dir, tmp_path):
    tickets = read_raw_tickets(spark, small_dir)
    estimator = outcomes.BreachRisk(table(spark, small_dir, ACCOUNTS))
    model = estimator.fit(tickets)
    model.save(f"{tmp_path}/risk")
    loaded = TraitModel.load(spark, f"{tmp_path}/risk")
    assert collect_sorted_rows(
        estimator.predict(tickets, loaded)
    ) == collect_sorted_rows(estimator.predict(tickets, model))

    router = routing.fit_router(tickets)
    router.save(f"{tmp_path}/router")
    loaded = routing.Router.load(spark, f"{tmp_path}/router")
    assert collect_sorted_rows(
        routing.route_tickets(tickets, loaded)
    ) == collect_sorted_rows(routing.route_tickets(tickets, router))
