"""Tests for models and approximations, validated by brute force, error bounds and held-out accuracy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hamgam.expected import prepend_shared_ctes
from hamgam.plans.members.identity import member_match_model, near_duplicate_members
from hamgam.plans.reports.estimates import (
    QUANTILES,
    add_to_dashboard,
    approx_api_latency,
    approx_dashboard_totals,
    frequent_contact_values,
)
from hamgam.plans.reports.failure_risk import sync_failure_risk
from tests.helpers import (
    assert_same_rows,
    edit_distance,
    rows_of,
    load_duckdb_tables,
    read_rows,
)

LATEST_PEOPLE_SQL = "FROM memberships WHERE person_vid IS NOT NULL QUALIFY idd = max(idd) OVER (PARTITION BY person_vid)"
NAMED_PEOPLE_SQL = f"""-- uses: typed_days
SELECT calendar_day, person_vid, first_name || last_name FROM ({LATEST_PEOPLE_SQL}) JOIN typed_days ON typed = birthday
WHERE first_name <> '' AND last_name <> ''
"""
SHARED_MOBILE_PAIRS_SQL = f"""
WITH sharers AS (FROM ({LATEST_PEOPLE_SQL}) WHERE mobile <> '' QUALIFY count(*) OVER (PARTITION BY mobile) <= 20)
SELECT a.person_vid, b.person_vid, (nullif(a.national_code, '') = nullif(b.national_code, ''))::INTEGER AS label,
       CASE WHEN label IS NULL THEN 'open' WHEN a.person_vid[1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END
FROM sharers a JOIN sharers b ON a.mobile = b.mobile AND a.person_vid < b.person_vid
"""
LABELLED_INVOICES_SQL = """
SELECT invoice_vid, CASE fetch_status WHEN 'FAILED' THEN 1 WHEN 'SYNCED' THEN 0 END AS label,
       CASE WHEN label IS NULL THEN 'open' WHEN issue_date >= '2024-09-01' THEN 'test' ELSE 'train' END
FROM service_invoices WHERE invoice_vid IS NOT NULL QUALIFY idd = max(idd) OVER (PARTITION BY invoice_vid)
"""
EXACT_TOTALS_SQL = """-- uses: synced_rows
SELECT source_table, coalesce(fetch_status, 'PENDING'), false, count(*), count(DISTINCT group_key)
FROM synced_rows GROUP BY ALL
UNION ALL
SELECT source_table, 'ALL', true, count(*), count(DISTINCT group_key) FROM synced_rows GROUP BY ALL
"""
MODELS = {
    member_match_model: (SHARED_MOBILE_PAIRS_SQL, 0.65),
    sync_failure_risk: (LABELLED_INVOICES_SQL, 0.7),
}


@pytest.fixture(params=["large", "awkward", "by_person", "empty"])
def data_dir(request, table_sets, sample_root) -> str:
    return (table_sets | {"large": str(sample_root / "sf0.1")})[request.param]


def area_under_roc(labelled_scores: list[tuple[int, float]]) -> float:
    negatives = sorted(score for label, score in labelled_scores if label == 0)
    positives = [score for label, score in labelled_scores if label == 1]
    assert min(len(negatives), len(positives)) >= 50
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_near_duplicates_match_brute_force(spark, data_dir):
    normalization_map = {
        ord(" "): None,
        0x200C: None,
        0x064A: 0x06CC,
        0x0643: 0x06A9,
    } | {code: code + 32 for code in range(65, 91)}
    people_by_birthday = defaultdict(list)
    for birthday, person_vid, name in (
        load_duckdb_tables(data_dir)
        .sql(prepend_shared_ctes(NAMED_PEOPLE_SQL))
        .fetchall()
    ):
        people_by_birthday[birthday].append(
            (person_vid, name.translate(normalization_map))
        )
    candidate_pairs = (
        pair
        for people in people_by_birthday.values()
        for pair in combinations(sorted(people), 2)
    )
    scored_pairs = [(a[0], b[0], edit_distance(a[1], b[1])) for a, b in candidate_pairs]
    assert_same_rows(
        near_duplicate_members(spark, data_dir),
        [pair for pair in scored_pairs if pair[2] <= 2],
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_assign_deterministic_probability_to_every_row(
    spark, data_dir, model, start_focusing
):
    predictions = rows_of(model(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in predictions],
        load_duckdb_tables(data_dir).sql(MODELS[model][0]).fetchall(),
    )
    assert all(0 <= row[-1] <= 1 for row in predictions)
    start_focusing()
    assert rows_of(model(spark, data_dir)) == predictions


@pytest.mark.parametrize("model", MODELS)
def test_models_meet_auc_threshold_on_test_split(spark, sample_root, model):
    test_rows = (
        model(spark, str(sample_root / "sf0.1")).filter("data_split = 'test'").collect()
    )
    assert (
        area_under_roc([(row.label, row[-1]) for row in test_rows]) >= MODELS[model][1]
    )


def test_single_class_training_data_yields_neutral_risk(site):
    invoices = [{"invoice_vid": "a", "fetch_status": "FAILED"}, {"invoice_vid": "b"}]
    assert (
        rows_of(site(service_invoices=invoices).run(sync_failure_risk), "risk")
        == [(0.5,)] * 2
    )


def test_estimated_totals_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in load_duckdb_tables(data_dir)
        .sql(prepend_shared_ctes(EXACT_TOTALS_SQL))
        .fetchall()
    }
    estimated = {
        row[:4]: row[4] for row in rows_of(approx_dashboard_totals(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_incremental_rows_merge_into_stored_summaries(spark, site):
    env = site(services=[{"service_vid": key} for key in "aab"])
    env.run(approx_dashboard_totals)
    incremental_df = spark.createDataFrame(
        [("services", key, "SYNCED") for key in "bc"],
        ["source_table", "group_key", "fetch_status"],
    )
    totals_df = add_to_dashboard(env.store, incremental_df)
    assert rows_of(totals_df, "sync_status", "row_count", "approx_groups") == [
        ("ALL", 5, 3),
        ("PENDING", 3, 2),
        ("SYNCED", 2, 2),
    ]


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir):
    latencies = defaultdict(dict)
    for row in read_rows(data_dir, "api_responses"):
        if row["elapsed_ms"] is not None:
            latencies[row["source_table"], row["call_type"]][row["response_id"]] = row[
                "elapsed_ms"
            ]
    estimates = approx_api_latency(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(latencies)
    for row in estimates:
        values = sorted(latencies[row[:2]].values())
        assert (row.calls, row.at_timeout) == (
            len(values),
            sum(value >= 90_000 for value in values),
        )
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * row.calls) for rank in ranks)
                <= 0.005 * row.calls + 1
            )


@pytest.mark.parametrize("field", ["mobile", "national_code"])
def test_finds_frequent_values_and_excludes_rare_values(spark, data_dir, field):
    counts = Counter(
        row[field] for row in read_rows(data_dir, "memberships") if row[field]
    )
    total = counts.total()
    frequent_values = {
        row.field_value: row
        for row in frequent_contact_values(spark, data_dir).collect()
        if row.field_name == field
    }
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= set(
        frequent_values
    )
    for value, row in frequent_values.items():
        assert row.filled_rows == total and counts[value] >= 0.005 * total
        assert abs(row.approx_rows - counts[value]) <= 0.005 * total
