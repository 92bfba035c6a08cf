"""The words of a batch of texts as numpy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working on a text takes a few dozen times its size, so tasks take their batches in slices of about this much.
SLICE_BYTES = 2**20

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of `size` bytes plus one text at most."""
    sizes = pc.binary_length(texts).to_numpy()
    parts = sizes_to_offsets(sizes)[:-1] // size
    return (
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(parts)).tolist(), len(texts)]
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into `slices` of their `text`."""
    return (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], size)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs from the one before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values after which every bit depends on all of them."""
    hashes = (hashes ^ (hashes >> 30)) * MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def bare(words: pa.Array) -> pa.Array:
    """Words in lower case, with only their letters, marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class Utf8:
    """Texts as one array of bytes. Text i starts at `offsets[i]`, and a line break is added after each."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        ended = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        offsets = sizes_to_offsets(pc.binary_length(ended).to_numpy())
        return cls(np.frombuffer(ended.buffers()[2], np.uint8, offsets[-1]), offsets)

    def split(self) -> tuple["Words", np.ndarray, np.ndarray]:
        """The words, and the bytes at which each starts and ends."""
        filled = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(filled, prepend=False)).reshape(-1, 2).T.copy()
        )
        buffers = pa.py_buffer(sizes_to_offsets(ends - starts)), pa.py_buffer(
            self.data[filled]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        words = Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.offsets),
        )
        return words, starts, ends


@dataclass(frozen=True)
class Words:
    """Words as `ids` into their `vocabulary`. Those of text i are `ids[borders[i]:borders[i + 1]]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return Utf8.of(texts).split()[0]

    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every batch."""
        return string_hashes(self.vocabulary)[self.ids]

    def bare(self) -> "Words":
        """The words without case and punctuation. Those that were only punctuation are left out."""
        encoded = bare(self.vocabulary).dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        stays = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return Words(
            ids[stays], encoded.dictionary, sizes_to_offsets(stays)[self.borders]
        )

    def padded(self, width: int) -> "Words":
        """The words with empty ones added to each text that has some, but fewer than `width`."""
        missing = np.where(self.counts() > 0, np.maximum(width - self.counts(), 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.borders[1:], missing), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return Words(ids, vocabulary, self.borders + sizes_to_offsets(missing))

    def window_starts(self, width: int) -> np.ndarray:
        """The words from which their text goes on for `width` words at least."""
        return np.flatnonzero(
            np.arange(width, len(self.ids) + width)
            <= np.repeat(self.borders[1:], self.counts())
        )

    def window_ids(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Numbers from 0, in order of appearance, that are equal exactly for windows of equal words."""
        if not len(starts):
            return np.empty(0, np.int32)
        windows = np.lib.stride_tricks.sliding_window_view(self.ids, width)[starts]
        kind = pa.binary(width * self.ids.itemsize)
        encoded = pa.Array.from_buffers(
            kind, len(starts), [None, pa.py_buffer(windows)]
        ).dictionary_encode()
        return encoded.indices.to_numpy()

    def distinct_windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the id and the start of each window that is the first of its kind in its text."""
        starts = self.window_starts(width)
        owners = self.owners()[starts]
        ids = self.window_ids(starts, width)
        repeated = np.flatnonzero(np.bincount(ids)[ids] > 1)
        is_first = np.ones(len(ids), bool)
        is_first[repeated] = False
        is_first[
            repeated[
                np.unique(owners[repeated] << 32 | ids[repeated], return_index=True)[1]
            ]
        ] = True
        return owners[is_first], ids[is_first], starts[is_first]


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, places: Iterable[int]
) -> np.ndarray:
    """For each start, a hash of the words at the given places after it."""
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = np.zeros(starts.max() + 1, np.uint64)
    for place in places:
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[place : place + len(hashes)]
    return mix_hashes(hashes[starts])
