"""Tests for block apportionment, source mixing and the end-to-end corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from hamgam.llm.mixing import MixConfig, apportion_blocks, mix_documents
from hamgam.sources.folders import materialize
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_typos,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def test_quotas_match_sequential_block_allocation(spark, rng):
    demands = [("large", 900.0, 1000), ("capped", 300.0, 7)]
    demands += [(f"s{n}", rng.choice([2.0, 45.5]), 99) for n in range(40)]
    allocated, expected = Counter(), Counter()
    for block in range(200):
        eligible = (demand for demand in demands if allocated[demand[0]] < demand[2])
        source, *_ = min(
            eligible,
            key=lambda demand: (-demand[1] / (2 * allocated[demand[0]] + 1), demand[0]),
        )
        allocated[source] += 1
        expected[source, block // 50] += 1
    quotas = apportion_blocks(
        spark.createDataFrame(demands, "source string, target double, max_blocks long"),
        200,
        shards=4,
    )
    assert_same_rows(quotas, [(*key, quota) for key, quota in expected.items()])


@pytest.mark.parametrize("blocks", [0, 3, 101, 700, 5000])
def test_apportionment_handles_ties_uneven_shards_and_exhausted_sources(spark, blocks):
    demands = [
        ("capped", 1e5, 40),
        ("faint", 0.01, 900),
        *((f"s{n}", 0.1 * (1 + n % 3 * 2), 30) for n in range(9)),
    ]
    priorities = sorted(
        (-target / (2 * allocated + 1), source)
        for source, target, cap in demands
        for allocated in range(cap)
    )
    expected = Counter(
        (source, block * 7 // blocks)
        for block, (_, source) in enumerate(priorities[:blocks])
    )
    quotas = apportion_blocks(
        spark.createDataFrame(demands, "source string, target double, max_blocks long"),
        blocks,
        shards=7,
    )
    assert_same_rows(quotas, [(*key, quota) for key, quota in expected.items()])


def test_apportions_billions_of_blocks_exactly(spark):
    targets = {"huge": 4_700_000_000, "tiny": 1200}
    demands = [(source, float(target), target) for source, target in targets.items()]
    demands = spark.createDataFrame(
        demands, "source string, target double, max_blocks long"
    )
    expected = [
        (source, shard, target // 16)
        for source, target in targets.items()
        for shard in range(16)
    ]
    assert_same_rows(
        apportion_blocks(demands, sum(targets.values()), shards=16), expected
    )


def test_tiny_source_meets_target_when_source_sizes_are_skewed(spark):
    huge_source = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('a ', 2000) AS text", "'huge' AS source"
    )
    docs = huge_source.union(
        spark.createDataFrame([(-1, "alone", "tiny")], huge_source.schema)
    )
    weights = spark.createDataFrame(
        [("huge", 1), ("tiny", 1)], "source string, weight int"
    )
    assert rows_of(mix_documents(docs, weights).groupBy("source").sum("taken")) == [
        ("huge", 7_999_998),
        ("tiny", 3),
    ]


def test_mix_meets_shard_quotas_without_exceeding_max_epochs(spark, rng):
    sizes = {"large": 1900, "small": 100, None: 600, "unweighted": 200}
    rows = [
        (
            start,
            " ".join(f"{source}-{n}" for n in range(start, start + 50)),
            None,
            source,
        )
        for source, size in sizes.items()
        for start in range(0, size, 50)
    ]
    rows += [
        (None, None, None, "large"),
        (7, " ", None, "small"),
        (7, " ", None, "small"),
    ]
    weights = spark.createDataFrame(
        [("large", 1), ("small", 5), (None, 1), ("absent", 9)],
        "source string, weight int",
    )

    def run_mix(rows: list[tuple], seed: int) -> list:
        config = MixConfig(share=0.5, max_epochs=2, shards=2, block_words=20, seed=seed)
        return mix_documents(
            with_conflicting_columns(create_documents_df(spark, rows)), weights, config
        ).collect()

    mix = run_mix(rows, seed=0)
    words_by_shard = Counter()
    for chunk in mix:
        assert chunk.taken == len(split_words(chunk.text)) and chunk.size == "mine"
        words_by_shard[chunk.shard, chunk.source] += chunk.taken
    quotas = {"large": 300, "small": 100, None: 300}
    assert words_by_shard == {
        (shard, source): n_words
        for shard in (0, 1)
        for source, n_words in quotas.items()
    }
    word_counts = Counter(word for chunk in mix for word in split_words(chunk.text))
    assert all(
        count == (2 if word.startswith("small") else 1)
        for word, count in word_counts.items()
    )
    assert (
        Counter(mix)
        == Counter(run_mix(rng.sample(rows, len(rows)), seed=0))
        != Counter(run_mix(rows, seed=1))
    )


@pytest.mark.slow
def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, rng, tmp_path):
    footer = "The standing footer of all these pages"
    question = generate_text(rng, 20)
    clean = [
        (n, generate_text(rng, 100, lang), lang, f"site{n % 3}")
        for n, lang in enumerate(["north", "south"] * 15)
    ]
    bad_texts = {
        100: "12 34 !!",
        101: generate_text(rng, 60, "east"),
        102: footer,
        103: f"{generate_text(rng, 60)}\n{footer}",
        104: f"{generate_text(rng, 60)}\n{footer}",
        105: add_typos(rng, clean[0][1], 1),
        106: f"{generate_text(rng, 40)} {add_typos(rng, question, 1)}",
    }
    rows = [
        *clean,
        clean[1],
        *bad_texts.items(),
        (None, generate_text(rng, 50)),
        *((200, text) for text in EDGE_CASE_TEXTS[:5]),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[{"item_id": 1, "text": question}])

    docs, dropped_ids = with_conflicting_columns(create_documents_df(spark, rows)), []
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered = materialize(stage(spark, docs, data_dir))
        assert filtered.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for doc_id, in rows_of(
                    docs.select("doc_id").exceptAll(filtered.select("doc_id"))
                )
            ]
        )
        docs = filtered
    assert dropped_ids == [[100, 101, *[200] * 5], [102], [1, 105], [106]]
    assert rows_of(
        docs.filter(docs.text.contains(footer) | (docs.n_chars > 2000)), "doc_id"
    ) == [(104,)]
    n_words = sum(len(split_words(text)) for text, in rows_of(docs, "text"))
    assert sum(
        taken for taken, in rows_of(mix_stage(spark, docs, data_dir), "taken")
    ) == pytest.approx(n_words, rel=0.01)


@pytest.mark.slow
def test_pipeline_runs_on_sample_edge_case_and_empty_tables(
    spark, on_all_table_sets, table_sets
):
    def check(data_dir: str) -> None:
        mix = corpus_pipeline.run(spark, data_dir).collect()
        assert bool(mix) == (data_dir != table_sets["empty"])
        assert all(
            (row.taken, row.n_chars) == (len(split_words(row.text)), len(row.text))
            for row in mix
        )

    on_all_table_sets(check)
