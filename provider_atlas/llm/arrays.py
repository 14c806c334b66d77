"""Arrow and NumPy steps that the corpus operators share inside their tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024 * 1024
# The odd multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype="uint64"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    opens = np.zeros(len(columns[0]), dtype=bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype="int64")])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets that divide them."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], "int64", len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", "uint8")
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices_by_size(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about `size` bytes. A longer text stays whole."""
    chunk = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(chunk)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of one text column."""
    for batch in batches:
        for rows in slices_by_size(batch[column], size):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut rows that are sorted by numeric keys, so that no key is split between batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        if len(starts) > 1:
            yield pa.concat_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        elif len(starts):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


class Words(NamedTuple):
    """The words of some texts, in order, as `codes` into their `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of_word: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, strip: str = "") -> "Words":
        """Split at ASCII white space, and take the characters of `strip` off each word's ends."""
        lists = pc.ascii_split_whitespace(texts)
        pieces = pc.ascii_trim(lists.flatten(), strip) if strip else lists.flatten()
        is_word = pc.not_equal(pc.binary_length(pieces), 0)
        encoded = pieces.filter(is_word).dictionary_encode()
        owners = lists.value_parent_indices().filter(is_word).to_numpy()
        counts = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), owners, counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), "uint64", len(spellings)
        )
