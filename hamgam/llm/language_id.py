"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into phrases, each the longest match in a language's sample plus one byte. The more similar the text is
to the language, the fewer phrases it needs. A suffix automaton of the sample finds the matches in one step per byte.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    greatest,
    left,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from hamgam.llm.columns import whole_text
from hamgam.llm.words import Utf8, sizes_to_offsets, iter_text_slices
from hamgam.operators.joins import broadcast_if_small
from hamgam.sources.folders import materialize

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang string, score double, bits_per_byte double"

EXCERPT_CHARACTERS = 256
# Total sample size across all languages. Capped because an automaton uses about 250 bytes per sample byte in every task.
MAX_MODEL_BYTES = 2**19
MAX_LANGUAGES = 1024

SPACE = 0x20
# Texts are split into lanes (fixed-size chunks) so thousands can be parsed at once. Phrases never cross a lane boundary.
LANE_BYTES = 256
# Pads the last lane of a text. This byte never occurs in normalised text.
PADDING = 0
# Extra code length, in bits, that halves a language's likelihood. A phrase costs about 24 bits.
BITS_PER_HALVING = 12


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted `languages`, each with its sample length and suffix automaton."""

    languages: tuple[str, ...]
    automata: Broadcast

    def guess(self, text: Column | str = "text") -> Column:
        """Predict the language with the shortest code length, with its probability and cross-entropy (PREDICTION_SCHEMA).

        Ties resolve to the first language. Returns UNDETERMINED with score 0 if the text is null or has no letters, or
        if the model has no languages.
        """
        return arrow_udf(lambda texts: self._guesses(texts), PREDICTION_SCHEMA)(
            whole_text(text)
        )

    def _guesses(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts) if self.languages else []:
            row_indices = text_slice.start + np.flatnonzero(
                pc.match_substring_regex(texts[text_slice], r"\pL")
            )
            if len(row_indices):
                normalised = normalise_texts(texts.take(row_indices))
                bits = _code_lengths(normalised, self.automata.value)
                lang_indices[row_indices] = bits.argmin(axis=0)
                score[row_indices] = 1 / np.exp2(
                    (bits.min(axis=0) - bits) / BITS_PER_HALVING
                ).sum(axis=0)
                entropy[row_indices] = bits.min(axis=0) / np.diff(normalised.offsets)
        lang = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [lang, score, entropy], ["lang", "score", "bits_per_byte"]
        )


def fit_languages(
    labelled_docs: DataFrame, sample_docs: int = 512, sample_bytes: int = 2**16
) -> LanguageModel:
    """Fit a model on the rows of `labelled_docs` (text, lang) that have a language and at least one letter.

    Each language's sample has one excerpt from each of `sample_docs` distinct texts, sampled by hash, and is capped at
    `sample_bytes` or an equal share of MAX_MODEL_BYTES. Row order and duplicates therefore do not affect the model.
    """
    hashed_docs = labelled_docs.select(
        "lang", whole_text().alias("text"), xxhash64("text").alias("draw")
    )
    hashes = (
        hashed_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", "draw")
        .distinct()
    )
    hashes = materialize(hashes)
    counts = materialize(hashes.groupBy("lang").count())
    n_languages = counts.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, and a model holds {MAX_LANGUAGES} at most"
        )
    # Hashes are uniformly distributed, so only the lowest hash range of each language needs to be sorted.
    is_candidate = col("draw") / 2.0**64 + 0.5 <= (2 * sample_docs + 50) / col("count")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("place")
    ranked = (
        hashes.join(broadcast(counts), "lang")
        .filter(is_candidate)
        .select("lang", "draw", rank)
    )
    sampled = materialize(ranked.filter(col("place") <= sample_docs))
    sample_bytes = min(sample_bytes, MAX_MODEL_BYTES // max(n_languages, 1))

    start = (
        pmod("draw", greatest(F.length("text") - EXCERPT_CHARACTERS, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = struct(
        "place", substring("text", start, EXCERPT_CHARACTERS).alias("text")
    ).alias("excerpt")
    excerpts = hashed_docs.join(broadcast_if_small(sampled), ["lang", "draw"]).select(
        "lang", excerpt
    )
    sample_text = array_join(sort_array(collect_set("excerpt"))["text"], " ")
    samples = dict(
        excerpts.groupBy("lang").agg(left(sample_text, lit(2 * sample_bytes))).collect()
    )

    languages = tuple(sorted(samples))
    normalised_samples = [
        normalise_texts(pa.array([samples[lang]])).data[:sample_bytes]
        for lang in languages
    ]
    automata = [
        (len(sample), *build_suffix_automaton(sample)) for sample in normalised_samples
    ]
    return LanguageModel(
        languages, labelled_docs.sparkSession.sparkContext.broadcast(automata)
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Filter `docs` to the rows confidently identified as one of the model's languages.

    Drops texts that have no letters, match several languages equally, or match none well (e.g. another script).
    Each row is evaluated on its text alone. If the model has no languages, only the check for letters applies.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.guess()
    is_confident = (prediction["score"] > 0) & (prediction["score"] >= min_score)
    return docs.filter(
        is_confident & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def normalise_texts(texts: pa.Array) -> Utf8:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space. Each result ends with a space."""
    lowered = Utf8.of(pc.utf8_lower(texts))
    is_letter = ((lowered.data >= ord("a")) & (lowered.data <= ord("z"))) | (
        lowered.data >= 0x80
    )
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    sizes = np.add.reduceat(keep_mask, lowered.offsets[:-1], dtype=np.int64)
    return Utf8(
        np.maximum(lowered.data * is_letter, SPACE)[keep_mask], sizes_to_offsets(sizes)
    )


def build_suffix_automaton(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix automaton (Blumer et al., 1985) and return its byte-to-column lookup and transition table.

    Paths from state 0 correspond to substrings of `sample`. A mismatch transitions back to state 0, and PADDING
    transitions to the last state, which is absorbing.
    """
    alphabet, symbols = np.unique(sample, return_inverse=True)
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols.tolist():
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            clone = suffix_links[target] = suffix_links[last] = len(transitions) - 1
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    unseen_column = len(alphabet)
    padding_column = len(alphabet) + 1
    byte_to_column = np.full(256, unseen_column, np.uint8)
    byte_to_column[alphabet], byte_to_column[PADDING] = (
        np.arange(len(alphabet)),
        padding_column,
    )
    table = np.zeros((len(transitions) + 1, padding_column + 1), np.int32)
    for state, targets in enumerate(transitions):
        for symbol, target in targets.items():
            table[state, symbol] = target
    table[:, padding_column] = len(transitions)
    return byte_to_column, table


def _code_lengths(texts: Utf8, automata: list[tuple]) -> np.ndarray:
    """Return the code lengths in bits as an array of shape (n_languages, n_texts).

    Each phrase costs one sample position plus one byte, which compensates for differences in sample length.
    """
    sizes = np.diff(texts.offsets)
    n_lanes = sizes // LANE_BYTES + 1
    padded = np.insert(
        texts.data, np.repeat(texts.offsets[1:], n_lanes * LANE_BYTES - sizes), PADDING
    )
    lane_bytes = padded.reshape(-1, LANE_BYTES).T.copy()
    lane_offsets = sizes_to_offsets(n_lanes)[:-1]
    return np.array(
        [
            np.add.reduceat(
                count_phrases(lane_bytes, byte_to_column, table), lane_offsets
            )
            * (math.log2(length + 1) + 8)
            for length, byte_to_column, table in automata
        ]
    )


def count_phrases(
    lane_bytes: np.ndarray, byte_to_column: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the phrases in each lane. `lane_bytes[i]` holds the i-th byte of every lane."""
    states = np.zeros(lane_bytes.shape[1], np.int32)
    phrase_counts = np.ones(lane_bytes.shape[1], np.int64)
    for current_bytes in lane_bytes:
        states = table.take(
            states * table.shape[1] + byte_to_column.take(current_bytes)
        )
        phrase_counts += states == 0
    return phrase_counts
