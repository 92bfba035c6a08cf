"""Tests for language identification and toxicity models trained on synthetic text. The toxic words are invented."""

import numpy as np
import pytest

from hamgam.llm.language_id import (
    PADDING,
    count_phrases,
    fit_languages,
    keep_known_languages,
    build_suffix_automaton,
)
from hamgam.llm.toxicity import ToxicityModel, fit_toxicity
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ["blorg", "snarfle", "grumpish", "zoggy", "flumph"]


def test_suffix_automaton_agrees_with_brute_force_longest_match(rng):
    for _ in range(50):
        sample, text = (
            bytes(rng.choices(letters, k=rng.randrange(200)))
            for letters in (b"abc", b"aabbcd")
        )
        n_phrases, match = 1, b""
        for byte in text:
            match += bytes([byte])
            if match not in sample:
                n_phrases, match = n_phrases + 1, b""
        padded_text = np.array([*text, PADDING, PADDING], np.uint8)[:, None]
        assert count_phrases(
            padded_text, *build_suffix_automaton(np.frombuffer(sample, np.uint8))
        ).tolist() == [n_phrases]


def test_language_identification_handles_class_imbalance(spark, rng):
    doc_counts = {"north": 200, "south": 3, "east": 20}
    labelled = [
        (None, generate_text(rng, 60, lang), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    model = fit_languages(
        create_documents_df(
            spark,
            [*labelled, (1, "a", "tiny"), (2, None, "mute"), (3, "unlabelled", None)],
        )
    )
    assert model.languages == ("east", "north", "south", "tiny")

    unseen = [
        (None, generate_text(rng, 12, lang).title(), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    mostly_south = (
        None,
        f"{generate_text(rng, 50_000)} {generate_text(rng, 400_000, 'south')}",
        "south",
    )
    without_letters = [(None, text, "und") for text in (None, "", " 12 ?! 😀")]
    docs = create_documents_df(spark, [*unseen, mostly_south, *without_letters])
    assert docs.filter(model.guess()["lang"] != docs.lang).isEmpty()


def test_drops_documents_in_unknown_languages(spark, rng):
    labelled = create_documents_df(
        spark,
        [
            (n, generate_text(rng, 80, lang), lang)
            for n in range(40)
            for lang in ("north", "south")
        ],
    )
    rows = [
        (1, generate_text(rng, 9)),
        (1, generate_text(rng, 9)),
        (None, generate_text(rng, 9, "south")),
        (2, generate_text(rng, 50, "east")),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (3, "1 2 3"), (4, None)])
    )
    filtered = keep_known_languages(docs, fit_languages(labelled))
    assert filtered.columns == docs.columns and rows_of(filtered, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert rows_of(keep_known_languages(docs, fit_languages(docs)), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]


def test_learns_sentence_toxicity_from_document_labels(spark, rng):
    def make_sentences(count: int) -> str:
        return " ".join(f"{generate_text(rng, 8, 'south')}." for _ in range(count))

    def make_toxic_sentence(n_toxic_words: int) -> str:
        return f"{generate_text(rng, 3, 'south')} {' '.join(rng.sample(TOXIC_WORDS, n_toxic_words)).title()}!"

    non_toxic = [(make_sentences(rng.randint(1, 12)), 0) for _ in range(400)]
    toxic = [
        (
            f"{make_sentences(rng.randrange(6))} {make_toxic_sentence(2)} {make_sentences(rng.randrange(6))}",
            1,
        )
        for _ in range(80)
    ]
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (None, 0, 7)]
    model = fit_toxicity(
        with_conflicting_columns(
            spark.createDataFrame(
                non_toxic + toxic + edge_cases, "text string, toxic int"
            )
        )
    )

    toxic_sentence = make_toxic_sentence(2)
    texts = [
        f"{make_sentences(5000)}\n{toxic_sentence}\n{make_sentences(3)}",
        make_sentences(5000),
        *EDGE_CASE_TEXTS,
    ]
    predictions = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.rate()
    )
    (score, [(start, end, _)]), *others = (
        prediction for _, prediction in rows_of(predictions)
    )
    assert score > 0.9 and texts[0][start:end] == toxic_sentence
    assert all(score < 0.5 and not toxic_spans for score, toxic_spans in others)


def test_combines_sentence_scores_with_noisy_or(spark):
    model = ToxicityModel(
        cues=("blorg ", "snar"), weights=(30.0, 29.0), bias=-30.0, leak=-30.0
    )
    docs = create_documents_df(
        spark,
        enumerate(
            ["Blorg", "blorg, blorg", "blorg. blorg", "snarfle\nsnarl\nsnare\nfine"]
        ),
    )
    predictions = [
        prediction for _, prediction in rows_of(docs.select("doc_id", model.rate()))
    ]
    assert [score for score, _ in predictions] == pytest.approx(
        [0.5, 0.5, 0.75, 1 - (1 - 1 / (1 + np.e)) ** 3]
    )
    assert [span[:2] for span in predictions[-1][1]] == [(0, 7), (8, 13), (14, 19)]


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark, rng):
    rows = [
        (f"{generate_text(rng, 20)} {rng.choice(TOXIC_WORDS) * toxic}", toxic)
        for toxic in (0, 0, 1)
        for _ in range(100)
    ]
    training_sets = (
        spark.createDataFrame(data, "text string, toxic int")
        for data in (rows, rows[::-1] + rows[:50])
    )
    model, reordered_model = (
        fit_toxicity(df, sample_docs=60, max_cues=20) for df in training_sets
    )
    assert model == reordered_model and 0 < len(model.cues) <= 20
