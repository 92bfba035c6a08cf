"""Tests for queries on sample, edge-case and empty tables against reference SQL, brute force or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import cycle

import pytest

from hamgam.llm import expected, queries
from tests.helpers import assert_same_rows, session_settings, read_rows
from tests.llm.corpus import load_duckdb_corpus, split_words, write_corpus

REFERENCE_SQL = {
    queries.url_verdicts: expected.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: expected.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_duplicate_groups: expected.EXACT_DUPLICATE_GROUPS_SQL,
    queries.repeated_line_removals: expected.REPEATED_LINE_REMOVALS_SQL,
    queries.repeated_span_removals: expected.REPEATED_SPAN_REMOVALS_SQL,
}


def join_with_documents(result, data_dir: str) -> list[tuple]:
    """Return (document, result row) pairs, asserting that each document has exactly one result row."""
    rows = result.collect()
    docs = {doc["doc_id"]: doc for doc in read_rows(data_dir, "documents")}
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return [(docs[row.doc_id], row) for row in rows]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, on_all_table_sets, query):
    def check(data_dir: str) -> None:
        reference = load_duckdb_corpus(data_dir).sql(REFERENCE_SQL[query])
        result = query(spark, data_dir)
        assert result.columns == list(reference.columns)
        assert_same_rows(result, reference.fetchall())

    on_all_table_sets(check)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.benchmark_overlaps,
        queries.url_verdicts,
        queries.secret_spans,
    ],
)
def test_shuffle_join_fallback_returns_same_rows_without_shuffling_text(
    spark, table_sets, monkeypatch, capsys, query
):
    broadcast_rows = query(spark, table_sets["sample"]).collect()
    monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, table_sets["sample"])
        result.explain("formatted")
        assert_same_rows(result, broadcast_rows)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not re.findall(
        r"\b(?:row|text|html)#", "".join(shuffle_inputs)
    )


def test_source_mix_meets_capped_targets(spark, on_all_table_sets):
    def check(data_dir: str) -> None:
        pairs = join_with_documents(queries.source_mix(spark, data_dir), data_dir)
        sizes = Counter()
        sampled_words = Counter()
        for doc, row in pairs:
            assert (
                row.size == len(split_words(doc["text"]))
                and 0 <= row.taken <= 3 * row.size
            )
            sizes[doc["source"]] += row.size
            sampled_words[doc["source"]] += row.taken

        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        )
        targets = {}
        while weights:
            scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
            capped = {
                source: 3 * sizes[source]
                for source in weights
                if scale * weights[source] > 3 * sizes[source]
            }
            targets |= capped or {
                source: scale * weight for source, weight in weights.items()
            }
            weights = {
                source: weight
                for source, weight in weights.items()
                if source not in targets
            }
        for doc, row in pairs:
            assert (row.source_size, row.target) == (
                sizes[doc["source"]],
                pytest.approx(targets[doc["source"]]),
            )
        assert dict(sampled_words) == pytest.approx(targets, rel=0.01)

    on_all_table_sets(check)


def test_secret_spans_match_regex_search(spark, on_all_table_sets):
    patterns = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def check(data_dir: str) -> None:
        for doc, row in join_with_documents(
            queries.secret_spans(spark, data_dir), data_dir
        ):
            matches = sorted(
                (
                    match.start(),
                    rank,
                    f"{match.start(1)}:{match.end()}",
                    f"{kind}:{match.start()}:{match.end()}",
                )
                for rank, (kind, (pattern, min_length)) in enumerate(patterns.items())
                for match in re.finditer(pattern, doc["text"] or "")
                if len(match[1]) >= min_length
            )
            base_spans = [span for *_, span in matches]
            assert (
                row.base_sha256
                == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
            )
            verdict_spans = re.findall(
                r"(?:live|weak|shared|example):\d+:\d+", row.spans
            )
            assert [
                span
                for span in row.spans.split(",")
                if span and span not in verdict_spans
            ] == base_spans
            assert {value_span for *_, value_span, _ in matches} <= {
                span.partition(":")[2] for span in verdict_spans
            }
            assert row[1:4] == tuple(
                sum(span.startswith(kind) for span in base_spans) for kind in patterns
            )

    on_all_table_sets(check)


def test_secret_spans_cover_all_detectors_and_verdicts(spark, tmp_path):
    # All credentials here are fake.
    token = "q8Zr2LmX0vTbJd93kQpw7Xz1"
    cases = [
        (f"ghp_1{token}", 1, "live:0:29"),
        (f"ghp_2{token}", 2, "shared:0:29"),
        (f"ghp_3{token}", 3, "example:0:29"),
        ("ghp_" + "x" * 25, 1, "weak:0:29"),
        (f"eyJ{token}.eyJx.y", 2, "shared:0:34"),
        (f"Bearer 4{token}", 2, "shared:7:32"),
        (f"db://app:5{token}@host", 2, "shared:9:35"),
        (f"PRIVATE KEY-----\n{token * 3}", 2, "shared:17:89"),
    ]
    occurrences = [
        (text, f"owner{owner}", span)
        for text, n_owners, span in cases
        for owner in range(n_owners)
    ]
    docs = [
        {"doc_id": n, "text": text, "source": owner}
        for n, (text, owner, _) in enumerate(occurrences)
    ]
    result = queries.secret_spans(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(
        result.select("doc_id", "spans"),
        [(n, span) for n, (*_, span) in enumerate(occurrences)],
    )
    for row in result.collect():
        for verdict in ("live", "weak", "shared", "example"):
            assert row[f"n_{verdict}"] == row.spans.count(verdict)


def test_flags_only_documents_that_quote_a_benchmark_item(spark, on_all_table_sets):
    def check(data_dir: str) -> None:
        items = [split_words(item["text"]) for item in read_rows(data_dir, "benchmark")]
        prefixes = [" ".join(words[:13]) for words in items if len(words) >= 13]
        for doc, row in join_with_documents(
            queries.benchmark_overlaps(spark, data_dir), data_dir
        ):
            text = " ".join(split_words(doc["text"]))
            assert (
                row.contaminated
                == any(prefix in text for prefix in prefixes)
                == (row.overlap_words >= 13)
            )

    on_all_table_sets(check)


def test_language_predictions_meet_min_accuracy_on_held_out_documents(
    spark, on_all_table_sets, table_sets
):
    def check(data_dir: str) -> None:
        pairs = join_with_documents(
            queries.language_predictions(spark, data_dir), data_dir
        )
        for doc, row in pairs:
            assert (
                row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
                and 0 <= row.score <= 1
            )
            assert (row.lang_pred != "und") == any(map(str.isalpha, doc["text"] or ""))
        if data_dir == table_sets["sample"]:
            is_correct = [
                doc["lang"] == row.lang_pred for doc, row in pairs if row.held_out
            ]
            assert sum(is_correct) >= 0.98 * len(is_correct)

    on_all_table_sets(check)


def test_toxicity_scores_meet_min_auc_on_held_out_documents(
    spark, on_all_table_sets, table_sets
):
    def check(data_dir: str) -> None:
        rows = [
            row
            for _, row in join_with_documents(
                queries.toxicity_scores(spark, data_dir), data_dir
            )
        ]
        for row in rows:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if data_dir == table_sets["sample"]:
            labels = {
                label["doc_id"]: label["toxic"]
                for label in read_rows(data_dir, "labels")
            }
            non_toxic, toxic = (
                [r.score for r in rows if r.held_out and labels.get(r.doc_id) == n]
                for n in (0, 1)
            )
            assert sum(pos > neg for pos in toxic for neg in non_toxic) >= 0.9 * len(
                toxic
            ) * len(non_toxic)

    on_all_table_sets(check)
