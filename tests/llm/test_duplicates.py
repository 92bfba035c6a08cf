"""Tests for exact, near-duplicate, line and span deduplication against brute-force references."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from hamgam.llm import near_duplicates
from hamgam.llm.exact_duplicates import group_exact_duplicates, without_blanks
from hamgam.llm.line_index import LineIndex
from hamgam.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hamgam.llm.repeated_lines import drop_repeated_lines, drop_repeated_lines_of_batch
from hamgam.llm.repeated_spans import remove_repeated_spans
from hamgam.llm.star_components import star_components
from tests.helpers import SimulatedCrash, assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    generate_edge_case_texts,
    create_documents_df,
    add_typos,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for edge in edges:
        component = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(component, component)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def test_exact_duplicates_are_grouped_by_content_despite_hash_collisions(spark):
    rows = [
        (5, "a b"),
        (4, "ab"),
        (6, "a\tb"),
        (None, "a b"),
        (7, "ba"),
        (8, None),
        (9, " "),
        (1, "x"),
        (1, "x"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "alone")])
    )
    groups = group_exact_duplicates(
        docs, without_blanks, digest=lambda content: lit(b"same")
    )
    assert rows_of(groups.drop("digest")) == [
        (None, None, 1, True),
        (None, 5, 4, False),
        *[(1, 1, 2, True)] * 2,
        (4, 5, 4, False),
        (5, 5, 4, True),
        (6, 5, 4, False),
        (7, 7, 1, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
    ]


def test_exact_deduplication_handles_skewed_data(spark):
    docs = spark.range(0, 30_000, 1, 12).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups = group_exact_duplicates(docs)
    assert rows_of(
        groups.filter("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(1, 10_000, 10_000)]


def test_star_components_handles_chains_and_hubs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(200, 900)),
        (7, 7),
        (-1, 1000),
        (1000, -1),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(
        star_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_minhash_config_meets_false_negative_rate_at_threshold():
    minhash = MinHashConfig(threshold=0.85)
    assert (1 - 0.85**minhash.rows) ** minhash.bands <= minhash.miss_rate
    assert 0.6 < minhash.min_agreement / (minhash.bands * minhash.rows) < 0.7
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)


def test_near_duplicates_in_oversized_buckets_match_brute_force(
    spark, rng, monkeypatch
):
    """Cover near-threshold variants of an absent original, a chain of edits, and pages that share a template."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 8)
    monkeypatch.setattr("hamgam.llm.shingles.BLOCK_WEIGHT", 6000)
    monkeypatch.setattr("hamgam.llm.shingles.MATRIX_CELLS", 2000)
    monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    page = generate_text(rng, 75)
    template = generate_text(rng, 100)
    chain = [generate_text(rng, 60)]
    for _ in range(12):
        chain.append(add_typos(rng, chain[-1], 1))
    texts = [
        *generate_edge_case_texts(rng),
        *chain,
        *(add_typos(rng, page, rng.randint(1, 3)) for _ in range(90)),
    ]
    texts += [f"{template} {generate_text(rng, rng.randint(8, 60))}" for _ in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(4, 5)
    ]
    roots = {doc_id: doc_id for doc_id in sets} | find_connected_components(edges)
    expected = [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert_same_rows(group_near_duplicates(create_documents_df(spark, rows)), expected)


@pytest.fixture
def compared(monkeypatch) -> list:
    """Capture the groups compared on full shingle sets, treating buckets of three or more as oversized."""
    groups = []
    original = near_duplicates.confirmed_links
    monkeypatch.setattr(near_duplicates, "CROWDED", 2)
    monkeypatch.setattr(
        near_duplicates,
        "confirmed_links",
        lambda members, *args: groups.append(members) or original(members, *args),
    )
    return groups


def test_avoids_pairwise_comparison_of_near_duplicates_and_templated_pages(
    spark, rng, compared
):
    page = generate_text(rng, 200)
    template = generate_text(rng, 100)
    texts = [
        *(add_typos(rng, page, 1) for _ in range(500)),
        *(f"{template} {generate_text(rng, 50)}" for _ in range(500)),
    ]
    assert (
        group_near_duplicates(create_documents_df(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 1 + 500
    )
    leader_candidates, unresolved_candidates = compared
    assert (
        leader_candidates.count() < 10 * len(texts) and unresolved_candidates.isEmpty()
    )


def make_templated_pages(template: str, n_pages: int, own_words: int) -> list[str]:
    return [
        " ".join([template, *(f"own{page}.{word}" for word in range(own_words))])
        for page in range(n_pages)
    ]


def test_avoids_pairwise_comparison_just_below_similarity_threshold(
    spark, rng, compared
):
    pages = make_templated_pages(generate_text(rng, 104), n_pages=300, own_words=13)
    assert (
        group_near_duplicates(create_documents_df(spark, enumerate(pages)))
        .filter("kept")
        .count()
        == 300
    )
    assert compared[-1].isEmpty()


def test_only_outliers_among_templated_pages_are_used_as_probes(spark, rng, compared):
    template = generate_text(rng, 104)
    pages = make_templated_pages(template, n_pages=300, own_words=13)
    truncated = " ".join(template.split()[:90])
    near_duplicate = f"{pages[7]} more"
    groups = group_near_duplicates(
        create_documents_df(spark, enumerate([*pages, truncated, near_duplicate]))
    )
    assert rows_of(groups.filter("NOT kept"), "doc_id", "component_id") == [(301, 7)]
    assert set(rows_of(compared[-1].filter("probing"), "doc_id")) <= {
        (7,),
        (300,),
        (301,),
    }


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark, rng):
    page = generate_text(rng, 100)
    other_page = generate_text(rng, 100)
    rows = [
        (2, page),
        (2, page),
        (3, add_typos(rng, page, 1)),
        (None, page),
        (4, other_page),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 2, 4, 5, 6)
    ]


@pytest.mark.parametrize("batches", [1, 7])
def test_keeps_common_lines_only_in_last_document_regardless_of_batching(
    spark, batches
):
    common = "This line is in three documents"
    rare = "This line is in two documents"
    rows = [
        *[(1, f"a\n{common}\n\n {common.upper()}\t\n{rare}")] * 2,
        (1, "another text\nunder the same id"),
        (2, common),
        (9, f"{common}\n{rare}\n{common}"),
        (None, f"{common}\n{rare}"),
        *((doc_id, "too short to count") for doc_id in (3, 4, 5)),
        (6, None),
    ]
    cleaned = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows)), batches=batches
    )
    assert rows_of(
        cleaned.filter("lines = 'mine'"), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (None, rare, 2, 1),
        *[(1, f"a\n\n{rare}", 5, 2)] * 2,
        (1, "another text\nunder the same id", 2, 0),
        (2, "", 1, 1),
        *((doc_id, "too short to count", 1, 0) for doc_id in (3, 4, 5)),
        (6, None, 1, 0),
        (9, f"{common}\n{rare}\n{common}", 3, 0),
    ]


def test_line_index_compacts_and_merges_runs_without_shuffle(spark):
    def make_batch(doc_id: int):
        return spark.createDataFrame(
            [(b"all", doc_id), (bytes([doc_id % 2]), doc_id)],
            "line_hash binary, doc_id long",
        )

    with LineIndex(spark, min_docs=3, fan_in=2) as index:
        for doc_id in range(5):
            index.add(make_batch(doc_id))
        assert {level: len(runs) for level, runs in index.levels.items() if runs} == {
            0: 1,
            2: 1,
        }
        assert rows_of(index.common_lines()) == [(b"\x00", 0), (b"all", 0)]
        entries = index.open_entries(make_batch(5))
        plan = get_physical_plan(entries)
        assert (
            plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
            and "Python" not in plan
        )
        assert rows_of(entries, "line_hash") == [(b"\x01",)]
    assert not spark.catalog.listTables(pattern="hamgam_line_run_*")


def test_persisted_line_index_resumes_and_retries_are_idempotent(
    spark, tmp_path, stop_before
):
    menu = "Home, news and contact us"
    rare = "A line of just two documents"
    index_dir = str(tmp_path / "line index")

    def process_batch(batch_id: int, *rows: tuple) -> list[tuple]:
        return rows_of(
            drop_repeated_lines_of_batch(
                create_documents_df(spark, rows), batch_id, index_dir
            ),
            "doc_id",
            "text",
        )

    assert process_batch(0, (1, menu), (2, menu), (None, menu)) == [
        (None, menu),
        (1, menu),
        (2, menu),
    ]
    assert process_batch(1) == []
    third_batch = [(3, f"{menu}\n{rare}"), (4, rare), (5, None)]
    stop_before("min-docs-3")
    with pytest.raises(SimulatedCrash):
        process_batch(2, *third_batch)
    assert (
        process_batch(2, *third_batch)
        == process_batch(2, *third_batch)
        == [(3, rare), (4, rare), (5, None)]
    )
    assert process_batch(3, (6, f"{rare}\nown\n{menu}")) == [(6, "own")]
    with pytest.raises(ValueError, match="holds 4 batches"):
        process_batch(1)
    with LineIndex(spark, min_docs=3, folder=index_dir) as index:
        assert {
            level: [run.first_batch for run in runs]
            for level, runs in index.levels.items()
        } == {1: [0], 0: [3]}
        plan = get_physical_plan(
            index.common_among(spark.createDataFrame([(b"new",)], "line_hash binary"))
        )
        assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "fingerprint_bits",
    [40, 3],
    ids=["broadcast", "shuffled, with colliding fingerprints"],
)
def test_repeated_spans_match_brute_force_ngram_search(
    spark, rng, monkeypatch, fingerprint_bits
):
    monkeypatch.setattr("hamgam.llm.de_bruijn.SLICE_BYTES", 3000)
    monkeypatch.setattr("hamgam.llm.parcels.RECORDS_PER_BUCKET", 10_000)
    monkeypatch.setattr("hamgam.llm.repeated_spans.PLACES_PER_ROW", 500)
    if fingerprint_bits < 40:
        monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    repetitive = [" ".join(rng.choices("ab", k=300)) for _ in range(12)]
    texts = [
        *generate_edge_case_texts(rng),
        *repetitive,
        *(" ".join(map(str, range(n))) for n in (76, 77, 140, 141, 300)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[-8:], (rows[0][0], repetitive[0]), (None, repetitive[1])]

    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(split_words(text)[start:] for start in range(13))))

    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text in rows[:-1]:
        for ngram in get_ngrams(text):
            doc_ids_by_ngram[ngram].append(doc_id)
    expected = []
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min(doc_ids_by_ngram[ngram]) < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(13)}
        remaining_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                text is None,
                remaining_words,
                len(split_words(text)),
                len(removed),
                sorted(removed),
            )
        )

    actual = []
    for row in remove_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, rows)), 13, fingerprint_bits
    ).collect():
        removed = [pos for span in row.removed for pos in range(*span)]
        actual.append(
            (
                row.doc_id,
                row.text is None,
                split_words(row.text),
                row.n_words,
                row.n_removed,
                removed,
            )
        )
    assert_same_rows(actual, expected)


def test_span_removal_preserves_whitespace_in_remaining_text(spark):
    cleaned = remove_repeated_spans(
        create_documents_df(spark, [(1, "a b c"), (2, " é\n\na\tb  c\nend\n")]), k=3
    )
    assert rows_of(cleaned, "doc_id", "text", "removed") == [
        (1, "a b c", ()),
        (2, " é\n\nend\n", ((1, 4),)),
    ]
