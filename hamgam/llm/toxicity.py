"""Toxicity scoring by noisy-OR multiple-instance learning (Maron and Lozano-Pérez, 1998; Viola et al., 2005).

Labels are per document. The model scores sentences and treats a document as toxic if any sentence is toxic, so a
single insult is not diluted by a long document and the sentence scores locate it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    log,
    octet_length,
    try_divide,
    when,
    xxhash64,
)

from hamgam.llm.columns import whole_text
from hamgam.llm.words import (
    Utf8,
    bare,
    sizes_to_offsets,
    split_batches,
    iter_text_slices,
)
from hamgam.operators.joins import broadcast_if_small
from hamgam.sources.folders import materialize

SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)

# A word's features (cues) are the full word with a trailing space, plus prefixes that also match its inflected forms.
STEM_LENGTHS = (4, 5, 6)
SENTENCE_ENDS = list(b".!?")
LINE_BREAK = ord("\n")

# Minimum log-likelihood ratio for a feature's association with toxic documents to be significant.
MIN_EVIDENCE = 3.0
TRAINING_STEPS = 300
LEARNING_RATE = 0.2
# The loss adds half this per squared weight. Spreads weight across a document's features so each also works alone.
L2_PENALTY = 5.0
# Keeps the weights of spuriously correlated features at zero; they would otherwise accumulate in long documents.
L1_PENALTY = 0.5
INITIAL_LOG_ODDS = -5.0


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts, with their text index (`owners`) and `first_bytes`/`end_bytes` in `utf8`.

    A sentence ends at a line break or at a word whose last character is in SENTENCE_ENDS.
    """

    utf8: Utf8
    owners: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray
    word_sentences: np.ndarray
    word_ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        utf8 = Utf8.of(texts)
        words, starts, ends = utf8.split()
        is_last = np.isin(utf8.data[ends - 1], SENTENCE_ENDS)
        after_break = np.searchsorted(starts, np.flatnonzero(utf8.data == LINE_BREAK))
        is_last[after_break[after_break > 0] - 1] = True
        bounds = words.owners()[is_last], starts[np.roll(is_last, 1)], ends[is_last]
        return cls(
            utf8,
            *bounds,
            sizes_to_offsets(is_last)[:-1],
            words.ids,
            bare(words.vocabulary).cast(pa.string()),
        )

    def cues(self) -> Iterator[pa.Array]:
        """Yield one array per feature type, aligned with the vocabulary; null where a word is too short."""
        yield pc.binary_join_element_wise(self.vocabulary, "", " ")
        for length in STEM_LENGTHS:
            is_long_enough = pc.greater_equal(pc.utf8_length(self.vocabulary), length)
            yield pc.if_else(
                is_long_enough,
                pc.utf8_slice_codeunits(self.vocabulary, 0, length),
                None,
            )

    def find(self, known_features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for occurrences of `known_features`."""
        pairs = []
        for features in self.cues():
            feature_ids = (
                pc.index_in(features, known_features)
                .fill_null(-1)
                .to_numpy()[self.word_ids]
            )
            matches = np.flatnonzero(feature_ids >= 0)
            pairs.append(self.word_sentences[matches] << 32 | feature_ids[matches])
        return _unpack_distinct_pairs(np.concatenate(pairs))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model in which a sentence's log-odds are `bias` plus the `weights` of its features (`cues`).

    Sentences are scored relative to a sentence with no features, so any number of harmless sentences adds nothing
    to the document score. `leak` is the log-odds that a document is toxic independently of its sentences.
    """

    cues: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    leak: float

    def rate(self, text: Column | str = "text") -> Column:
        """Return a SCORE_SCHEMA struct: the toxicity probability and the `offending` sentence spans in code points.

        Offending sentences score at least 0.5; if only the whole text does, its top-scoring sentences are reported.
        Null or empty text gets the leak probability. Each text is scored independently.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._ratings(texts[chunk]) for chunk in iter_text_slices(texts)]
            )

        return arrow_udf(score_batch, SCORE_SCHEMA)(whole_text(text))

    def _ratings(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        doc_ids, utf8 = sentences.owners, sentences.utf8
        sentence_ids, feature_ids = sentences.find(pa.array(self.cues, pa.string()))
        hazards = _added_hazard(
            self.bias,
            np.bincount(
                sentence_ids, np.array(self.weights)[feature_ids], len(doc_ids)
            ),
        )
        scores = _hazard_to_probability(
            _hazard(self.leak) + np.bincount(doc_ids, hazards, len(texts))
        )

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, doc_ids, hazards)
        is_most_toxic = (
            (hazards == max_hazards[doc_ids]) & (hazards > 0) & (scores[doc_ids] >= 0.5)
        )
        flagged = np.flatnonzero(
            (_hazard_to_probability(hazards) >= 0.5) | is_most_toxic
        )
        continuation_offsets = np.flatnonzero(utf8.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        doc_starts = to_char_offsets(utf8.offsets[doc_ids[flagged]])
        bounds = [
            to_char_offsets(pos[flagged]) - doc_starts
            for pos in (sentences.first_bytes, sentences.end_bytes)
        ]
        offending = pa.StructArray.from_arrays(
            [*bounds, _hazard_to_probability(hazards[flagged])],
            ["start", "end", "score"],
        )
        offsets = np.searchsorted(doc_ids[flagged], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        spans_by_doc = pa.ListArray.from_arrays(offsets, offending)
        return pa.StructArray.from_arrays(
            [scores, spans_by_doc], ["score", "offending"]
        )


def fit_toxicity(
    labelled_df: DataFrame,
    sample_docs: int = 10_000,
    sample_bytes: int = 2**25,
    max_cues: int = 2000,
) -> ToxicityModel:
    """Fit a model on the rows of `labelled_df` (text, toxic) whose label is 0 or 1.

    Up to `sample_docs` distinct texts and `sample_bytes` are sampled per label by hash, then reweighted to the class
    proportions. Spark selects the `max_cues` features most associated with toxicity, and a single task fits their
    weights. Row order and duplicates do not affect the model. Without toxic examples, all scores are near 0.
    Null text is treated as empty, and other columns are ignored.
    """
    sample_df = materialize(_stratified_sample(labelled_df, sample_docs, sample_bytes))
    features = _select_features(sample_df, max_cues)

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences = Sentences.of(batch["text"])
            sentence_ids, feature_ids = sentences.find(pa.array(features, pa.string()))
            doc_starts = np.searchsorted(sentences.owners, np.arange(len(batch) + 1))
            offsets = np.searchsorted(sentence_ids, doc_starts).astype(np.int32)
            bag_columns = {
                "sentences": pa.ListArray.from_arrays(
                    offsets, sentence_ids - doc_starts[sentences.owners[sentence_ids]]
                ),
                "cues": pa.ListArray.from_arrays(offsets, feature_ids),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("draw", "toxic", "weight")}
                | bag_columns
            )

    def fit_parameters(bags: pa.Table) -> pa.Table:
        sorted_bags = bags.sort_by([("toxic", "ascending"), ("draw", "ascending")])
        return pa.table({"parameters": [_fit_noisy_or(sorted_bags, len(features))]})

    schema = "draw long, toxic boolean, weight double, sentences array<long>, cues array<long>"
    result = (
        sample_df.mapInArrow(build_bags, schema)
        .groupBy()
        .applyInArrow(fit_parameters, "parameters array<double>")
        .collect()
    )
    *weights, bias, leak = result[0].parameters if result else _start(0).tolist()
    active_ids = [i for i, weight in enumerate(weights) if weight > 0]
    return ToxicityModel(
        tuple(features[i] for i in active_ids),
        tuple(weights[i] for i in active_ids),
        bias,
        leak,
    )


def _stratified_sample(
    labelled_df: DataFrame, sample_docs: int, sample_bytes: int
) -> DataFrame:
    """Sample each label, returning `toxic`, `draw` (text hash), `text` and `weight` (inverse sampling rate)."""
    docs = labelled_df.select(
        col("toxic").cast("int"), whole_text().alias("text")
    ).filter(col("toxic").isin(0, 1))
    docs = docs.select(
        (col("toxic") == 1).alias("toxic"), xxhash64("text").alias("draw"), "text"
    )
    doc_hashes = materialize(
        docs.select("toxic", "draw", octet_length("text").alias("bytes")).distinct()
    )
    candidates = doc_hashes.filter(col("bytes") <= sample_bytes).orderBy("draw")
    negatives, positives = (
        candidates.filter(col("toxic") == label).limit(sample_docs)
        for label in (False, True)
    )

    label_window = Window.partitionBy("toxic")
    sampled = negatives.union(positives).withColumn(
        "so_far", F.sum("bytes").over(label_window.orderBy("draw"))
    )
    sampled = sampled.filter(col("so_far") <= sample_bytes).join(
        doc_hashes.groupBy("toxic").count(), "toxic"
    )
    sampled = sampled.select(
        "toxic", "draw", (col("count") / count("*").over(label_window)).alias("weight")
    )
    return docs.join(
        broadcast_if_small(materialize(sampled)), ["toxic", "draw"]
    ).distinct()


def _select_features(sample_df: DataFrame, max_cues: int) -> list[str]:
    """Return the features overrepresented in toxic documents, by descending log-likelihood ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences, is_toxic = Sentences.of(batch["text"]), batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            features = pa.concat_arrays(sentences.cues()).drop_null().unique()
            sentence_ids, feature_ids = sentences.find(features)
            doc_ids, feature_ids = _unpack_distinct_pairs(
                sentences.owners[sentence_ids] << 32 | feature_ids
            )
            n_docs, n_toxic = (
                np.bincount(ids, minlength=len(features))
                for ids in (feature_ids, feature_ids[is_toxic[doc_ids]])
            )
            yield pa.record_batch({"cue": features, "texts": n_docs, "toxic": n_toxic})

    counts = sample_df.mapInArrow(
        count_features, "cue string, texts long, toxic long"
    ).groupBy("cue")
    counts = materialize(
        counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    n_docs, n_toxic = col("texts"), col("toxic")
    expected_toxic = n_docs * (
        counts.agg(F.sum(n_toxic) / F.sum(n_docs)).first()[0] or 0.0
    )
    llr = llr_term(n_toxic, expected_toxic) + llr_term(
        n_docs - n_toxic, n_docs - expected_toxic
    )
    significant = counts.filter((n_toxic > expected_toxic) & (llr >= MIN_EVIDENCE))
    return [
        row.cue
        for row in significant.orderBy(llr.desc(), "cue").limit(max_cues).collect()
    ]


def _start(n_features: int) -> np.ndarray:
    """Return the initial parameter vector: feature weights, then bias and leak."""
    return np.append(np.zeros(n_features), [INITIAL_LOG_ODDS, INITIAL_LOG_ODDS])


def _fit_noisy_or(bags: pa.Table, n_features: int) -> np.ndarray:
    """Maximise the penalised likelihood of the document labels with Adam, keeping feature weights non-negative."""
    is_toxic, sample_weight = bags["toxic"].to_numpy(), bags["weight"].to_numpy()
    sample_weight = sample_weight / sample_weight.max()
    sentences = bags["sentences"].combine_chunks()
    feature_ids = bags["cues"].combine_chunks().flatten().to_numpy()
    keys = (
        sentences.value_parent_indices().to_numpy().astype(np.int64) << 32
        | sentences.flatten().to_numpy()
    )
    keys, sentence_ids = np.unique(keys, return_inverse=True)
    doc_ids = keys >> 32

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(doc_ids))
        doc_hazards = _hazard(leak) + np.bincount(
            doc_ids, _added_hazard(bias, weight_sums), len(bags)
        )
        doc_grad = sample_weight * np.where(
            is_toxic, 1 - 1 / _hazard_to_probability(doc_hazards), 1
        )
        sentence_grad = doc_grad[doc_ids] * _sigmoid(bias + weight_sums)
        bias_grad = sentence_grad.sum() - doc_grad[doc_ids].sum() * _sigmoid(bias)
        leak_grad = doc_grad.sum() * _sigmoid(leak)
        return np.append(
            np.bincount(feature_ids, sentence_grad[sentence_ids], n_features)
            + L2_PENALTY * weights
            + L1_PENALTY,
            [bias_grad, leak_grad],
        )

    parameters = _start(n_features)
    avg_grad, avg_sq_grad = np.zeros((2, len(parameters)))
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(parameters)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        parameters -= (
            LEARNING_RATE
            * avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    return parameters


def _unpack_distinct_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate packed pairs, then return their upper and lower 32 bits."""
    pairs = np.sort(pairs)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to the hazard -log(1 - p), which is additive under a noisy-OR."""
    return np.logaddexp(0, log_odds)


def _added_hazard(bias: float, weight_sums: np.ndarray) -> np.ndarray:
    return _hazard(bias + weight_sums) - _hazard(bias)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return _hazard_to_probability(_hazard(log_odds))


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)
