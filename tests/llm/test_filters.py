"""Tests for URL filtering, secret scanning and benchmark decontamination. All credentials here are fake."""

import re
from itertools import combinations

import pytest

from hamgam.llm.decontamination import (
    SpacedSeedConfig,
    drop_contaminated,
    find_benchmark_overlaps,
)
from hamgam.llm.secret_scan import scan_secrets
from hamgam.llm.url_filter import classify_urls
from tests.helpers import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def test_rules_take_precedence_over_canonical_url_blocklist(spark, written_plans):
    rules = [
        ("Shop.test", "/a", "block"),
        ("shop.test", "/a", "allow"),
        ("test", "/a/fine", "allow"),
    ]
    rules += [
        ("open.test", None, "allow"),
        (None, "/", "block"),
        ("ads.test", "/", None),
    ]
    blocklist = [
        "https://www.news.test:443/story/?b=2&a=1&utm_source=x",
        "http://open.test/page",
        None,
        "rubbish",
    ]
    expected = [
        ("http://NEWS.test/story?a=1&b=2#top", None, "block"),
        ("http://news.test/story?a=1", None, "allow"),
        ("http://m.news.test/story?a=1&b=2", None, "allow"),
        ("http://open.test/page", "open.test", "allow"),
        *[("ftp://x.shop.test/a/fine", "shop.test/a", "block")] * 2,
        ("http://workshop.test/a/fine", "test/a/fine", "allow"),
        ("http://ads.test/", None, "allow"),
        ("rubbish", None, "allow"),
        (None, None, "allow"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    classified = classify_urls(
        pages,
        spark.createDataFrame(rules, RULES_SCHEMA),
        spark.createDataFrame(zip(blocklist), "url string"),
    )
    assert_same_rows(classified.select("url", "rule", "verdict"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([get_physical_plan(classified), *written_plans]),
    )


@pytest.mark.parametrize("bits_per_entry", [0.1, 16])
def test_filter_false_positives_do_not_block_urls(spark, bits_per_entry):
    pages = spark.range(20_000).selectExpr(
        "id", "concat('http://site.test/', id) AS url"
    )
    classified = classify_urls(
        pages,
        spark.createDataFrame([], RULES_SCHEMA),
        pages.where("id % 4 = 0"),
        bits_per_entry,
    )
    assert rows_of(classified.groupBy(classified.id % 4 == 0, "verdict").count()) == [
        (False, "allow", 15_000),
        (True, "block", 5000),
    ]


def test_unmatched_pages_bypass_join_when_verdicts_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    url_expr = "CASE id % 3 WHEN 0 THEN 'http://ads.test/' WHEN 1 THEN concat('http://site.test/', id) END AS url"
    pages = with_conflicting_columns(
        spark.range(3000).selectExpr(url_expr, "'page' AS html")
    )
    classified = classify_urls(
        pages, spark.createDataFrame([("ads.test", "/", "block")], RULES_SCHEMA)
    )
    assert rows_of(classified.groupBy("html", "verdict").count()) == [
        ("page", "allow", 2000),
        ("page", "block", 1000),
    ]
    assert re.search("BroadcastHashJoin.*LeftAnti", get_physical_plan(classified))


def test_secret_verdict_depends_on_owner_and_repository_counts(spark):
    def make_rows(secret: str, *doc_owners: tuple) -> list[tuple]:
        return [
            (doc_id, f"password = {secret}", None, owner)
            for doc_id, owner in doc_owners
        ]

    rows = [
        *make_rows("q8Zr2LmX0vTb", (1, "ann"), (2, "ann"), (2, "ann")),
        *make_rows("Jd93kQpw7Xz1", (3, "ann"), (4, None), (None, None)),
        *make_rows("Hw5nB0sY4eKc", (5, "ann"), (6, "bob"), (7, "cy")),
        *make_rows("changeme12345", (8, "ann")),
        *make_rows("aaaabbbb", (9, "ann")),
        *make_rows(
            "Tm1xV6oP9aGu", *((doc_id, "ann") for doc_id in range(10, 29)), (29, "bob")
        ),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, rows)),
        repository="doc_id",
        owner="source",
    )
    secrets = scanned.selectExpr("doc_id", "inline(secrets)")
    assert rows_of(secrets, "doc_id", "n_repositories", "n_owners", "verdict") == [
        (None, 3, 2, "shared"),
        *((doc_id, 2, 1, "live") for doc_id in (1, 2, 2)),
        *((doc_id, 3, 2, "shared") for doc_id in (3, 4)),
        *((doc_id, 3, 3, "example") for doc_id in (5, 6, 7)),
        *((doc_id, 1, 1, "weak") for doc_id in (8, 9)),
        *((doc_id, 20, 2, "example") for doc_id in range(10, 30)),
    ]


def test_reports_code_point_offsets_for_secrets_anywhere_in_text(spark):
    hexadecimal = "0123456789abcdef" * 2
    expected = {
        f"😀é API_KEY': '{hexadecimal}'": [("assign", 3, 46), ("hex", 14, 46)],
        "token=token: abcdefghij": [],
        "to\N{KELVIN SIGN}en=abcdefghij ſecret=abcdefghij": [],
        f"AKIA0123456789A {hexadecimal[1:]}": [],
        "x" * 3_000_000 + "AKIA0123456789AB": [("access", 3_000_000, 3_000_016)],
        "ghp_" + "Zx9" * 12: [("vendor", 0, 40)],
        "db://app:Zx9Zx9Zx9@host": [("url", 2, 19)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    scanned = scan_secrets(
        create_documents_df(spark, enumerate(expected)),
        repository="doc_id",
        owner="source",
    )
    actual = {
        row.text: [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in scanned.collect()
    }
    assert list(map(actual.get, expected)) == list(expected.values())


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        SpacedSeedConfig(masks=("#######",))
    with pytest.raises(ValueError, match="No mask"):
        SpacedSeedConfig(short_masks=("######",))


def test_window_match_allows_at_most_two_substitutions(spark, rng):
    item = generate_text(rng, 13).split()

    def make_text_with_quote(substituted: tuple[int, ...]) -> str:
        quote = " ".join(
            "swapped" if pos in substituted else word for pos, word in enumerate(item)
        )
        return f"{generate_text(rng, 5, 'south')} {quote} {generate_text(rng, rng.randrange(3), 'south')}"

    cases = [
        substituted
        for count in range(4)
        for substituted in combinations(range(13), count)
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join(item))], "item_id long, text string"
    )
    actual = find_benchmark_overlaps(
        create_documents_df(spark, enumerate(map(make_text_with_quote, cases))),
        benchmark,
    )
    expected = enumerate(
        [(5, 18, 7, len(substituted))] if len(substituted) < 3 else []
        for substituted in cases
    )
    assert_same_rows(actual.select("doc_id", "overlaps"), expected)


def test_short_item_match_allows_at_most_one_substitution(spark, rng):
    # The benchmark items and their corrupted quotes are synthetic.
    items = {
        n_words: [f"item{n_words}word{pos}" for pos in range(n_words)]
        for n_words in range(8, 13)
    }
    texts, expected = [], []
    for n_words, item in items.items():
        for substituted in (
            substituted
            for count in range(3)
            for substituted in combinations(range(n_words), count)
        ):
            quote = " ".join(
                "swapped" if pos in substituted else word
                for pos, word in enumerate(item)
            )
            start = rng.choice([0, 9])
            texts.append(
                f"{generate_text(rng, start)} {quote} {generate_text(rng, rng.choice([0, 9]))}"
            )
            expected.append(
                [(start, start + n_words, n_words, len(substituted))]
                if len(substituted) < 2
                else []
            )
    benchmark = [
        (0, generate_text(rng, 30, "east")),
        *((n_words, " ".join(item)) for n_words, item in items.items()),
    ]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    actual = find_benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)), benchmark
    )
    assert_same_rows(actual.select("doc_id", "overlaps"), enumerate(expected))


def test_decontamination_ignores_case_and_punctuation_and_requires_full_length_short_items(
    spark, rng, monkeypatch
):
    monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    long, short, tiny = (
        generate_text(rng, n_words, "east").split() for n_words in (40, 9, 7)
    )
    items = [
        (1, " ".join(long)),
        (1, " ".join(long)),
        (None, " ".join(short)),
        (3, " ".join(tiny)),
        (4, None),
    ]
    contaminated = [
        ", - ".join(long[20:35]).upper(),
        f"{generate_text(rng, 50_000)} {' '.join(short)}",
    ]
    contaminated += [" ".join([*short[:-1], "other"])]
    clean = [
        " ".join(long[:12]),
        " ".join([*short[:-2], "other", "other"]),
        " ".join(tiny),
        *EDGE_CASE_TEXTS,
    ]
    clean += [" ".join(short[:-1])]
    rows = [
        *enumerate([*contaminated, *clean]),
        (None, contaminated[0]),
        (None, clean[0]),
        (0, clean[0]),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    decontaminated = drop_contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert decontaminated.columns == docs.columns
    assert_same_rows(
        decontaminated.select("doc_id", "text"),
        [row for row in rows if row[1] not in contaminated],
    )
