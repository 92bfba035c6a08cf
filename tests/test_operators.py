"""Tests for the generic operators, compared with brute-force results on small datasets."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, lag, lead, row_number

from hamgam.operators.components import connected_components
from hamgam.operators.joins import generate_surrogate_id
from hamgam.operators.ordering import (
    with_id_blocks,
    with_row_number_from_blocks,
    with_range_blocks,
    with_row_number,
    with_lead,
    with_lag,
)
from hamgam.operators.paging import PageRange, paginate
from hamgam.operators.predicates import (
    Not,
    contains_pattern,
    find_latest_record,
    build_predicate,
)
from hamgam.operators.similar_names import build_name_signatures, find_similar_pairs
from tests.helpers import (
    assert_same_rows,
    edit_distance,
    create_df,
    rows_of,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def grouped(spark):
    """Return a skewed DataFrame with unique IDs and about half of its rows in one group."""
    rng = random.Random(1)
    ids = rng.sample(range(-300, 900), 500)
    rows = [
        (rng.choice(["hot", f"g{rng.randrange(60)}"]), idd, rng.randrange(4))
        for idd in ids
    ]
    return spark.createDataFrame(rows, "name string, idd long, weight int")


def test_row_number_from_blocks_matches_window_function(grouped):
    expected_df = grouped.withColumn(
        "place", row_number().over(Window.partitionBy("name").orderBy("idd"))
    )
    assert_same_rows(
        with_row_number_from_blocks(
            with_id_blocks(grouped, bits=4), ["name"], ["idd"], "place"
        ),
        expected_df,
    )


@pytest.mark.parametrize("group", [["name"], []])
def test_row_number_with_custom_ordering_matches_window_function(spark, grouped, group):
    order_by = [desc("weight"), "idd"]
    expected_df = grouped.withColumn(
        "place", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            with_row_number(grouped, group, order_by, "place"), expected_df
        )


def test_lag_and_lead_cross_block_boundaries(spark, grouped):
    window = Window.partitionBy("name").orderBy("idd")
    lag_df = with_lag(
        with_id_blocks(grouped, bits=4), ["name"], ["idd"], "idd", "other"
    )
    assert_same_rows(lag_df, grouped.withColumn("other", lag("idd").over(window)))
    with session_settings(spark, NO_COALESCE_CONF):
        lead_df = with_lead(
            with_range_blocks(grouped, ["name"], ["idd"]),
            ["name"],
            ["idd"],
            "idd",
            "other",
        )
        assert_same_rows(lead_df, grouped.withColumn("other", lead("idd").over(window)))


@pytest.mark.parametrize("group_limit", ["1000", "5"])
def test_shallow_and_deep_pagination_return_same_rows(spark, grouped, group_limit):
    hot_ids = sorted(row.idd for row in grouped.filter("name = 'hot'").collect())
    with session_settings(
        spark,
        NO_COALESCE_CONF
        | {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit},
    ):
        page_rows = rows_of(
            paginate(grouped, ["name"], ["idd"], PageRange(20, 3, 4)),
            "list_number",
            "idd",
            "page",
            "total",
            "pages",
        )
    assert page_rows == [
        (n + 1, hot_ids[n], n // 20 + 1, len(hot_ids), -(-len(hot_ids) // 20))
        for n in range(40, 80)
    ]


@pytest.mark.parametrize("pages", [(0, 1, 1), (10, 0, 1), (10, 3, 2)])
def test_invalid_page_ranges_are_rejected(pages):
    with pytest.raises(ValueError):
        PageRange(*pages)


def test_surrogate_ids_are_unique_and_exceed_existing_ids(spark):
    existing_df = spark.createDataFrame([(5,), (900,)], "id long")
    ids = [
        row[0]
        for row in spark.range(0, 50, 1, 4)
        .select(generate_surrogate_id(existing_df, "id"))
        .collect()
    ]
    assert len(set(ids)) == 50 and min(ids) > 900


def test_predicates_filter_rows_by_conditions(spark):
    flags_and_amounts = [(None, 5), (False, 6), (True, None)]
    receipts_df = create_df(
        spark,
        "receipts",
        [
            {"idd": n, "is_delete": f, "amount": a}
            for n, (f, a) in enumerate(flags_and_amounts)
        ],
    )

    def get_matching_ids(count_false: bool = False, **conditions) -> list[int]:
        return sorted(
            row.idd
            for row in receipts_df.filter(
                build_predicate(conditions, count_false)
            ).collect()
        )

    assert get_matching_ids() == [0, 1, 2]
    assert get_matching_ids(is_delete=False) == [0]
    assert get_matching_ids(is_delete=False, count_false=True) == [0, 1]
    assert get_matching_ids(is_delete=True, amount=None) == [2]
    assert get_matching_ids(amount=Not(5)) == [1]
    assert get_matching_ids(amount=[5, 7]) == [0]
    assert (
        get_matching_ids(amount=[])
        == get_matching_ids(amount=Not(None))
        == get_matching_ids(amount=0)
        == []
    )
    assert rows_of(find_latest_record(receipts_df, {"amount": [5, 6]}), "idd") == [(1,)]


def test_contains_pattern_supports_wildcards_without_escape_character(spark):
    text_df = spark.createDataFrame(
        [("a\nb",), ("a_b",), ("a\\b",), ("A_B",), (None,)], "text string"
    )
    assert rows_of(text_df.filter(contains_pattern("text", "a_b"))) == [
        ("a\nb",),
        ("a\\b",),
        ("a_b",),
    ]
    assert rows_of(text_df.filter(contains_pattern("text", "a_b", literal=True))) == [
        ("a_b",)
    ]
    assert rows_of(
        text_df.filter(contains_pattern("text", "a_B", literal=True, ignore_case=True))
    ) == [("A_B",), ("a_b",)]
    assert rows_of(text_df.filter(contains_pattern("text", "a\\"))) == [("a\\b",)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 3000)]
    edges += [
        (rng.randrange(4000, 4600), rng.randrange(4000, 4600)) for _ in range(300)
    ] + [(9000, 9000)]
    clusters = {}
    for src, dst in edges:
        merged = clusters.get(src, {src}) | clusters.get(dst, {dst})
        clusters |= dict.fromkeys(merged, merged)

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    component_nodes = (
        components_df.groupBy("component").agg(collect_list("node")).collect()
    )
    assert all(
        set(nodes) == clusters[component] for component, nodes in component_nodes
    )
    assert components_df.count() == sum(
        len(cluster) > 1 for cluster in clusters.values()
    )


@pytest.mark.parametrize("crowd", [1, 6, 1000])
@pytest.mark.parametrize("long_name", [5, 9, 30])
def test_similar_name_pairs_match_brute_force(spark, crowd, long_name):
    rng = random.Random(long_name)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", *"abی😀"]) + name[pos + rng.randrange(2) :]
            )
        return name

    base_names = [
        "".join(rng.choices("abی😀", k=length))
        for length in [*range(14), 29, 30, 31, 32, 33, 90]
    ]
    people = [
        (f"p{n:03d}", rng.randrange(2), add_typos(base_name))
        for n, base_name in enumerate(base_names * 12)
    ]
    scored_pairs = (
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(people, 2)
        if a[1] == b[1]
    )
    actual_df = find_similar_pairs(
        spark.createDataFrame(people, "id string, block int, name string"),
        crowd,
        long_name,
    )
    assert_same_rows(actual_df, [pair for pair in scored_pairs if pair[2] <= 2])


def test_segment_matching_alone_finds_all_similar_short_names(spark):
    names = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    scored_pairs = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(names), 2)
    )
    people_df = spark.createDataFrame(
        [(name, 0, name) for name in names], "id string, block int, name string"
    )
    assert_same_rows(
        find_similar_pairs(people_df, crowd=10_000),
        [pair for pair in scored_pairs if pair[2] <= 2],
    )


def test_signature_buckets_stay_small_for_long_names_with_common_prefix(spark):
    rng = random.Random(0)
    names = [
        (n, 0, "x" * 45 + "".join(rng.choices("abcdefgh", k=25))) for n in range(60)
    ]
    signatures_df = build_name_signatures(
        spark.createDataFrame(names, "spelling long, block int, name string")
    )
    assert (
        signatures_df.distinct()
        .groupBy("signature")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 12
    )
