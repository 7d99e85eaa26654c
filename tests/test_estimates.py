"""Test queries with no single exact result: compare sketches to exact values and evaluate models on held-out rows."""

import bisect
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from chartlake.models.coding import suggest_codes
from chartlake.models.readmission import predict_readmission_risk
from chartlake.models.segments import segment_patients
from chartlake.operators.frames import literal_df
from chartlake.quality.deliveries import (
    estimate_cardinality_by_code,
    estimate_frequent_keys,
)
from chartlake.queries import analytics, quality, silver, sql
from chartlake.reports.star import COUNT_COLUMNS
from chartlake.resources import CONDITION, ENCOUNTER, PATIENT
from tests.helpers import (
    assert_matches_sql,
    make_bronze_df,
    connect,
    day,
    collect_as_dicts,
    values,
)


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.1"


def run_exact_query(folder, statement: str) -> list[tuple]:
    return connect(folder).execute(sql.expand_statement(statement)).fetchall()


def held_out(key: str) -> bool:
    return hashlib.sha256(key.encode()).hexdigest() < "4"


def test_equal_hashes_imply_equal_content(spark, folder):
    hashed_df = silver.canonical_hash(spark, str(folder))
    statement = f"""SELECT {", ".join(CONDITION.flat_columns)}, count(*) AS row_count,
        min(extraction_timestamp) AS first_extracted FROM clean_condition GROUP BY ALL"""
    assert_matches_sql(
        hashed_df.drop("version_hash"), sql.expand_statement(statement), folder
    )
    assert set(Counter(values(hashed_df, "version_hash")).values()) == {1}


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, folder):
    statement = """SELECT code, count(*) AS row_count, count(DISTINCT patient_id) AS approx_patients,
        count(DISTINCT resource_id) AS approx_observations FROM clean_observation WHERE code IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        quality.approx_distinct_patients(spark, str(folder)),
        sql.expand_statement(statement),
        folder,
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS resource_id", "'c' AS code", "if(id = 0, '', NULL) AS patient_id"
    )
    [(_, _, patient_count, observation_count)] = values(
        estimate_cardinality_by_code(df)
    )
    assert patient_count == 1 and observation_count == pytest.approx(200_000, rel=0.03)
    assert values(estimate_cardinality_by_code(df.union(df).repartition(3))) == [
        ("c", 400_000, 1, observation_count)
    ]
    assert values(estimate_cardinality_by_code(df.coalesce(1))) == [
        ("c", 200_000, 1, observation_count)
    ]


def test_finds_frequent_keys_in_high_cardinality_data(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom'
        WHEN id % 3 = 0 THEN NULL ELSE string(id) END"""
    df = spark.range(300_000).selectExpr(
        "string(id) AS resource_id", f"{key_expr} AS code"
    )
    [(_, value, estimate, total)] = values(
        estimate_frequent_keys(df, ["code", "resource_id"])
    )
    assert (value, total) == ("often", 300_000) and abs(
        estimate - 3000
    ) <= 0.0025 * total


def test_frequent_key_estimates_are_within_error_bounds(spark, folder):
    rows = run_exact_query(
        folder, "SELECT patient_id, encounter_id, code FROM clean_observation"
    )
    counts = Counter(
        pair
        for row in rows
        for pair in zip(("patient_id", "encounter_id", "code"), row)
        if pair[1] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in values(quality.approx_frequent_keys(spark, str(folder)))
    }
    assert {key for key, count in counts.items() if count >= 0.01 * len(rows)} <= set(
        estimates
    )
    assert all(
        counts[key] >= 0.005 * len(rows)
        and abs(estimates[key] - counts[key]) <= 0.0025 * len(rows)
        for key in estimates
    )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    statement = """SELECT code, value_unit, list(value_num ORDER BY value_num) FROM quantities
        WHERE code IS NOT NULL AND value_num IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_exact_query(folder, statement)}
    results = values(analytics.approx_lab_quantiles(spark, str(folder)))
    assert len(results) == len(groups)
    for code, unit, count, *estimates in results:
        lab_values = groups[code, unit]
        assert count == len(lab_values)
        for quantile, estimate in zip((0.025, 0.5, 0.975), estimates):
            ranks = range(
                bisect.bisect_left(lab_values, estimate) + 1,
                bisect.bisect_right(lab_values, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 1 + 0.005 * count
            )


def test_readmission_risk_auc_and_calibration_on_held_out_stays(spark, folder):
    scored_df = analytics.readmission_risk(spark, str(folder))
    readmissions_sql = sql.load_statements()["readmissions"]
    statement = f"SELECT encounter_id, readmitted, sha256(patient_id) < '4' AS held_out FROM ({readmissions_sql})"
    assert_matches_sql(scored_df.drop("risk"), statement, folder)
    pos_scores, neg_scores = (
        values(scored_df.filter(f"held_out AND readmitted = {label}"), "risk")
        for label in (True, False)
    )
    assert np.mean(np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2 >= 0.65
    assert np.mean(pos_scores + neg_scores) == pytest.approx(
        len(pos_scores) / len(pos_scores + neg_scores), abs=0.1
    )


def test_held_out_labels_do_not_leak_into_risk_model(spark):
    rng = random.Random(5)

    def make_stay(patient: int, start: int) -> dict:
        period = {
            "period_start": day(start).isoformat(),
            "period_end": day(start + rng.random() * 9).isoformat(),
        }
        return {
            "resource_id": f"{patient}-{start}",
            "patient_id": str(patient),
            "class_code": "IMP",
            **period,
        }

    def predict_risks(stays: list[dict]) -> dict:
        scored_df = predict_readmission_risk(
            make_bronze_df(spark, PATIENT), make_bronze_df(spark, ENCOUNTER, *stays)
        )
        return dict(values(scored_df, "encounter_id", "risk"))

    index_stays = [make_stay(patient, 0) for patient in range(40)]
    readmissions = [make_stay(patient, 20) for patient in range(0, 40, 3)]
    baseline_risks = predict_risks(
        index_stays
        + [stay for stay in readmissions if not held_out(stay["patient_id"])]
    )
    all_risks = predict_risks(index_stays + readmissions)
    assert len(all_risks) > len(baseline_risks)
    assert {key: all_risks[key] for key in baseline_risks} == pytest.approx(
        baseline_risks
    )
    assert len(set(predict_risks(index_stays).values())) == 1


def assert_good_segments(segments_df) -> None:
    rows = collect_as_dicts(segments_df)
    points = np.log1p([[row[name] for name in COUNT_COLUMNS] for row in rows])
    segments = np.array([row["segment"] for row in rows])
    labels = sorted(set(segments))
    assert set(labels) <= set(range(5)) and len(labels) == min(
        5, len(np.unique(points, axis=0))
    )
    distances = {
        label: np.linalg.norm(points - points[segments == label].mean(axis=0), axis=1)
        for label in labels
    }
    assigned_distances = np.array(
        [distances[segment][i] for i, segment in enumerate(segments)]
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9)
        >= 0.98
    )
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum() + 1e-12


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    assert_good_segments(analytics.patient_segments(spark, str(data_dir / scale)))


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_segmentation_handles_few_distinct_points(spark, distinct_points):
    counts = [0] * 50 + list(range(distinct_points))
    rows = (
        {"patient_id": str(i), **dict.fromkeys(COUNT_COLUMNS, count)}
        for i, count in enumerate(counts)
    )
    schema = ", ".join(
        ["patient_id string", *(f"{name} bigint" for name in COUNT_COLUMNS)]
    )
    assert_good_segments(segment_patients(literal_df(spark, rows, schema)))


def test_code_suggestion_accuracy_on_held_out_conditions(spark, folder):
    training_rows = run_exact_query(
        folder,
        """SELECT code, lower(code_display) FROM current_condition
        WHERE code_display <> '' AND code IS NOT NULL AND sha256(resource_id) >= '4'""",
    )
    code_counts = Counter(code for code, _ in training_rows)
    displays = {display for _, display in training_rows}
    rows = collect_as_dicts(analytics.condition_code_suggestion(spark, str(folder)))
    assert all(row["suggested_code"] in code_counts for row in rows)
    eval_rows = [
        row
        for row in rows
        if row["role"] == "held_out" and code_counts[row["code"]] >= 3
    ]
    unseen_display_rows = [
        row for row in eval_rows if row["code_display"].lower() not in displays
    ]
    for group, min_accuracy in ((eval_rows, 0.9), (unseen_display_rows, 0.6)):
        assert len(group) >= 25
        assert sum(row["suggested_code"] == row["code"] for row in group) >= math.ceil(
            min_accuracy * len(group)
        )


def test_code_suggestions_tolerate_typos_and_require_training_data(spark):
    ids = (str(i) for i in range(99) if not held_out(str(i)))
    coded = [("A", "Sore elbow"), ("A", "sore elbow"), ("B", "Itchy knee")]
    uncoded = [(None, "KNEE, itchhy"), (None, "elbw sore"), (None, "???")]

    def get_suggestions(conditions: list[tuple]) -> list:
        rows = (
            {"resource_id": next(ids), "code": code, "code_display": display}
            for code, display in conditions
        )
        return values(
            suggest_codes(make_bronze_df(spark, CONDITION, *rows)),
            "code_display",
            "suggested_code",
        )

    assert get_suggestions(coded + uncoded) == [
        ("???", "A"),
        ("KNEE, itchhy", "B"),
        ("elbw sore", "A"),
    ]
    assert get_suggestions(uncoded[:1]) == [("KNEE, itchhy", None)]


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    ("query", "result"),
    [
        (analytics.approx_lab_quantiles, "p500"),
        (analytics.condition_code_suggestion, "suggested_code"),
        (analytics.patient_segments, "distance"),
        (analytics.readmission_risk, "risk"),
        (quality.approx_distinct_patients, "approx_patients"),
        (quality.approx_frequent_keys, "key_value"),
        (silver.canonical_hash, "version_hash"),
    ],
)
def test_results_are_non_null_on_edge_case_and_empty_tables(
    spark, table_folders, tables, query, result
):
    results = values(query(spark, str(table_folders[tables])), result)
    assert None not in results and bool(results) == (tables == "odd")
