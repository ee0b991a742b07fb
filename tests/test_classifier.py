import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shiplag.classifier import evaluation, features, metrics, queries, scoring
from shiplag.classifier.lines import labelled_lines, with_class_weights, with_split
from shiplag.classifier.model import fit_model, load_model, save_model
from shiplag.plans.analysis import run_classifier
from shiplag.sources.versions import read_published
from shiplag.streaming.queries import stream_late_risk_alerts
from tests.builders import line, make_feed, make_warehouse, orders_with_items
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_records
from tests.exact_model import ReferenceModel

TOLERANCE = 1e-3


@pytest.fixture(scope="module")
def lines(any_dir):
    return sorted(
        fetch_sql_records("labelled_lines", any_dir), key=lambda row: row["item_id"]
    )


@pytest.fixture(scope="module")
def final_model(lines):
    return ReferenceModel(lines, lines)


@pytest.fixture(scope="module")
def job_dir(spark, any_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("classifier"))
    run_classifier(spark, any_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def predictions(spark, job_dir):
    return collect_sorted_by_item(read_published(spark, job_dir, "predictions"))


@pytest.fixture(scope="module")
def holdout_model(lines, predictions):
    train_rows = [
        inputs for inputs, row in zip(lines, predictions) if row.split == "train"
    ]
    return ReferenceModel(lines, train_rows)


def collect_sorted_by_item(df):
    return sorted(df.collect(), key=lambda row: row.item_id)


def assert_approx_one_fifth(count, total):
    assert abs(count - total / 5) <= 2 * math.sqrt(total)


def test_job_predictions_match_reference_model(lines, predictions, holdout_model):
    assert [(row.item_id, row.actual) for row in predictions] == [
        (row["item_id"], row["actual"]) for row in lines
    ]
    probabilities = [row.probability for row in predictions]
    assert probabilities == pytest.approx(
        holdout_model.probabilities(lines), abs=TOLERANCE
    )
    assert all(row.predicted == (row.probability > 0.5) for row in predictions)
    assert_approx_one_fifth(sum(row.split == "test" for row in predictions), len(lines))


def test_published_and_queried_metrics_use_test_split(
    spark, any_dir, job_dir, predictions
):
    counts = Counter(
        (row.actual, row.predicted) for row in predictions if row.split == "test"
    )
    matrix = [
        (actual, predicted, counts[actual, predicted])
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert (
        collect_sorted_rows(read_published(spark, job_dir, "confusion_matrix"))
        == matrix
    )
    assert (
        collect_sorted_rows(queries.late_risk_confusion_matrix(spark, any_dir))
        == matrix
    )

    accuracy = [(counts.total(), (counts[0, 0] + counts[1, 1]) / counts.total())]
    assert collect_sorted_rows(read_published(spark, job_dir, "accuracy")) == accuracy
    assert collect_sorted_rows(queries.late_risk_accuracy(spark, any_dir)) == accuracy

    report = read_published(spark, job_dir, "classification_report")
    assert collect_sorted_rows(
        queries.late_risk_classification_report(spark, any_dir)
    ) == collect_sorted_rows(report)


def test_threshold_curve_uses_test_split(spark, any_dir, predictions):
    test_rows = [row for row in predictions if row.split == "test"]
    late_count = sum(row.actual for row in test_rows)
    expected = []
    for step in range(1, 20):
        flagged_labels = [
            row.actual for row in test_rows if row.probability > step / 20
        ]
        alerts = len(flagged_labels)
        true_pos = sum(flagged_labels)
        expected.append(
            (
                step / 20,
                alerts,
                true_pos,
                true_pos / (alerts or 1),
                true_pos / late_count,
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.late_risk_threshold_curve(spark, any_dir)), expected
    )


def test_model_beats_majority_class_baseline_on_test_split(spark, data_dir):
    matrix = collect_sorted_rows(queries.late_risk_confusion_matrix(spark, data_dir))
    true_neg, false_pos, false_neg, true_pos = (count for _, _, count in matrix)
    assert true_neg + true_pos > 1.1 * max(true_neg + false_pos, false_neg + true_pos)


def test_scaling_is_fitted_on_training_split_only(
    spark, any_dir, lines, predictions, holdout_model
):
    rows = collect_sorted_by_item(queries.late_risk_scaled_features(spark, any_dir))
    assert [row.split for row in rows] == [row.split for row in predictions]
    scaled_features = np.array([row.features for row in rows])
    np.testing.assert_allclose(
        scaled_features, holdout_model.features(lines), atol=1e-9
    )


def test_weights_balance_training_classes(spark, any_dir, predictions):
    rows = collect_sorted_by_item(queries.late_risk_split_and_weights(spark, any_dir))
    assert [row.split for row in rows] == [row.split for row in predictions]
    sizes = Counter((row.split, row.actual) for row in rows)
    train_size = sizes["train", 0] + sizes["train", 1]
    assert {(row.split, row.actual, row.weight) for row in rows} == {
        (split, actual, train_size / (2 * size) if split == "train" else None)
        for (split, actual), size in sizes.items()
    }
    for actual in (0, 1):
        assert_approx_one_fifth(
            sizes["test", actual], sizes["test", actual] + sizes["train", actual]
        )


def test_final_coefficients_minimise_objective(spark, any_dir, final_model):
    rows = queries.late_risk_model_coefficients(spark, any_dir).collect()
    terms = {row.feature: row for row in rows}
    indicators = [f"{name}_{level}" for name, level in final_model.indicators]
    ordered_terms = [
        terms.pop(name)[1:] for name in ("days_scheduled", *indicators, "intercept")
    ]
    means, scales, coefficients = np.array(ordered_terms).T
    assert not terms
    assert means == pytest.approx([*final_model.means, 0])
    assert scales == pytest.approx([*final_model.scales, 1])
    min_loss = final_model.objective(final_model.optimum)
    assert final_model.objective(coefficients) == pytest.approx(min_loss, rel=1e-7)


def test_saved_model_scores_feed(spark, any_dir, final_model):
    input_columns = (
        "item_id",
        "shipping_mode",
        "days_scheduled",
        "region",
        "category_name",
    )
    rows = [
        row.asDict() for row in queries.late_risk_score_feed(spark, any_dir).collect()
    ]
    scorable = fetch_sql_records("scorable_feed_lines", any_dir)
    assert sorted(tuple(row[name] for name in input_columns) for row in rows) == sorted(
        {tuple(row[name] for name in input_columns) for row in scorable}
    )
    probabilities = [row["probability"] for row in rows]
    assert probabilities == pytest.approx(
        final_model.probabilities(rows), abs=TOLERANCE
    )
    levels = final_model.levels
    has_new_level = [
        any(row[name] not in levels[name] for name in levels) for row in rows
    ]
    assert [row["has_new_level"] for row in rows] == has_new_level
    assert any(has_new_level)


def test_streaming_alerts_use_max_probability_per_order(spark, any_dir, final_model):
    lines_by_order = defaultdict(list)
    for row in fetch_sql_records("scorable_feed_lines", any_dir):
        if row["order_id"] is not None:
            lines_by_order[row["order_id"]].append(row)
    for alert in stream_late_risk_alerts(spark, any_dir).collect():
        rows = lines_by_order.pop(alert.order_id)
        assert alert.item_count == len({row["item_id"] for row in rows})
        assert alert.first_received == min(row["received_at"] for row in rows)
        assert (
            abs(alert.max_probability - final_model.probabilities(rows).max())
            < TOLERANCE
        )
        assert alert.alert == (alert.max_probability > 0.5)
    assert not lines_by_order


def test_cross_validation_does_not_leak_orders_across_folds(
    spark, any_dir, lines, tmp_path
):
    rows = collect_sorted_by_item(
        queries.late_risk_order_cross_validation(spark, any_dir, str(tmp_path))
    )
    order_folds = {(row.order_id, row.fold) for row in rows}
    assert len(order_folds) == len({row["order_id"] for row in lines})
    accuracies = []
    for fold in range(5):
        assert_approx_one_fifth(
            sum(assigned_fold == fold for _, assigned_fold in order_folds),
            len(order_folds),
        )
        train_rows = [
            inputs for inputs, row in zip(lines, rows, strict=True) if row.fold != fold
        ]
        expected = ReferenceModel(lines, train_rows).probabilities(lines)
        held_out = [
            (row, probability)
            for row, probability in zip(rows, expected)
            if row.fold == fold
        ]
        assert all(
            abs(row.probability - probability) < TOLERANCE
            for row, probability in held_out
        )
        correct = sum(row.predicted == row.actual for row, _ in held_out)
        accuracies.append((fold, len(held_out), correct / len(held_out)))
    assert_same_rows(
        collect_sorted_rows(read_published(spark, str(tmp_path), "fold_accuracy")),
        accuracies,
    )


def test_time_holdout_scores_last_fifth_of_months(spark, any_dir, lines):
    dated_rows = [row for row in lines if row["order_month"]]
    months = sorted({row["order_month"] for row in dated_rows})
    holdout_months = months[len(months) * 4 // 5 :]
    model = ReferenceModel(
        dated_rows,
        [row for row in dated_rows if row["order_month"] not in holdout_months],
    )

    results = sorted(queries.late_risk_time_holdout(spark, any_dir).collect())
    assert [result.order_month for result in results] == holdout_months
    for result in results:
        rows = [row for row in dated_rows if row["order_month"] == result.order_month]
        actual = np.array([row["actual"] for row in rows])
        probabilities = model.probabilities(rows)
        true_class_probs = np.where(actual == 1, probabilities, 1 - probabilities)
        assert (result.line_count, result.late_lines) == (len(rows), actual.sum())
        assert result.mean_probability == pytest.approx(
            probabilities.mean(), abs=TOLERANCE
        )
        assert (
            (true_class_probs > 0.5 + TOLERANCE).mean()
            <= result.accuracy
            <= (true_class_probs > 0.5 - TOLERANCE).mean()
        )


def test_predicted_revenue_at_risk_matches_reference_model(
    spark, any_dir, lines, final_model
):
    results = queries.predicted_revenue_at_risk(spark, any_dir).collect()
    assert {result.order_month for result in results} == {
        row["order_month"] for row in lines
    }
    for result in results:
        rows = [row for row in lines if row["order_month"] == result.order_month]
        revenue, actual = np.array([(row["revenue"], row["actual"]) for row in rows]).T
        probabilities = final_model.probabilities(rows)
        strict_mask = probabilities > 0.5 + TOLERANCE
        lenient_mask = probabilities > 0.5 - TOLERANCE
        at_risk = revenue * actual
        assert result.total_revenue == pytest.approx(revenue.sum())
        assert result.revenue_at_risk == pytest.approx(at_risk.sum())
        assert (
            revenue @ strict_mask - 1e-6
            <= result.predicted_at_risk
            <= revenue @ lenient_mask + 1e-6
        )
        assert (
            at_risk @ strict_mask - 1e-6
            <= result.caught_at_risk
            <= at_risk @ lenient_mask + 1e-6
        )


def test_model_save_load_round_trip(spark, job_dir, tmp_path):
    model = load_model(spark, job_dir)
    save_model(spark, model, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    assert (reloaded.base, reloaded.per_day) == pytest.approx(
        (model.base, model.per_day), rel=1e-12
    )
    for name, table in model.tables.items():
        assert (
            collect_sorted_rows(reloaded.tables[name])
            == collect_sorted_rows(table)
            != []
        )


def test_model_fits_and_scores_high_cardinality_feature(spark):
    lines_df = spark.range(0, 100_500, numPartitions=2).selectExpr(
        "double(id % 3) AS days_scheduled",
        "'Second Class' AS shipping_mode",
        "'Isles' AS region",
        "string(id) AS category_name",
        "id % 2 AS actual",
    )
    encoding = features.fit_encoding(lines_df)
    scored_df = fit_model(features.count_patterns(lines_df), encoding).predict(lines_df)
    assert encoding.width == 100_500
    assert (
        scored_df.where("predicted = actual AND NOT has_new_level").count() == 100_500
    )


def test_single_class_model_retains_levels_and_predicts_null(spark, tmp_path):
    warehouse = make_warehouse(spark)
    assert save_model(
        spark, scoring.fit_final_model(warehouse), str(tmp_path)
    ).isEmpty()
    feed_df = make_feed(
        spark, [line(item_id=1), line(item_id=2, shipping_mode="Drone")]
    )
    scored_df = scoring.score_feed(feed_df, warehouse, load_model(spark, str(tmp_path)))
    assert collect_sorted_rows(
        scored_df, "item_id", "has_new_level", "probability", "predicted"
    ) == [
        (1, False, None, None),
        (2, True, None, None),
    ]
    assert collect_sorted_rows(evaluation.time_holdout(warehouse)) == [
        ("2024-01", 1, 1, None, None)
    ]
    assert collect_sorted_rows(evaluation.predicted_revenue_at_risk(warehouse)) == [
        ("2024-01", 10.0, 10.0, None, None)
    ]


def test_constant_features_have_unit_scale_and_zero_coefficient(spark):
    tables = orders_with_items(("soon", 3), ("soon", 1))
    tables["shipping"] = [
        {"order_id": 1, "days_scheduled": 0.1, "late_delivery_risk": 0},
        {"order_id": 2, "days_scheduled": 0.1, "late_delivery_risk": 1},
    ]
    warehouse = make_warehouse(spark, **tables)
    model = scoring.fit_final_model(warehouse)
    assert collect_sorted_rows(model.coefficients)[0] == (
        0,
        "days_scheduled",
        pytest.approx(0.1),
        1.0,
        0.0,
    )
    probabilities = collect_sorted_rows(
        model.predict(labelled_lines(warehouse)), "probability"
    )
    assert probabilities == [(pytest.approx(0.5),)] * 4


def test_split_depends_on_seed_but_not_partitioning(spark):
    items = spark.range(500).toDF("item_id")
    split = collect_sorted_rows(with_split(items.coalesce(1)))
    assert collect_sorted_rows(with_split(items.repartition(7))) == split
    assert collect_sorted_rows(with_split(items, seed=7)) != split


def test_single_training_class_has_unit_weight(spark):
    df = spark.createDataFrame(pa.table({"split": ["train", "test"], "actual": [1, 0]}))
    assert collect_sorted_rows(with_class_weights(df)) == [
        ("test", 0, None),
        ("train", 1, 1.0),
    ]


def test_classification_report_matches_manual_calculation(spark):
    rows = pa.table(
        {"actual": [0, 0, 0, 0, 1, 1, 1], "predicted": [0, 0, 1, 1, 1, 0, None]}
    )
    matrix = metrics.confusion_matrix(spark.createDataFrame(rows))
    assert collect_sorted_rows(matrix) == [(0, 0, 2), (0, 1, 2), (1, 0, 1), (1, 1, 1)]
    assert_same_rows(
        collect_sorted_rows(metrics.classification_report(matrix)),
        [
            ("0", 4, 3, 2, 2 / 3, 0.5, 4 / 7),
            ("1", 2, 3, 1, 1 / 3, 0.5, 0.4),
            ("accuracy", 6, 6, 3, 0.5, 0.5, 0.5),
            ("macro avg", 6, 6, 3, 0.5, 0.5, 17 / 35),
            ("weighted avg", 6, 6, 3, 5 / 9, 0.5, 18 / 35),
        ],
    )


def test_empty_predictions_give_zeroed_report_and_null_accuracy(spark):
    matrix = metrics.confusion_matrix(
        spark.range(0).selectExpr("id AS actual", "id AS predicted")
    )
    assert (
        collect_sorted_rows(metrics.classification_report(matrix).drop("label"))
        == [(0,) * 6] * 5
    )
    assert collect_sorted_rows(metrics.accuracy(matrix)) == [(0, None)]
