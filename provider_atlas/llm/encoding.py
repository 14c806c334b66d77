"""Batch tokenization with caching that produces the same token IDs as the `tokenizers` library."""

from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from provider_atlas.llm import arrays

WORD_CACHE_SIZE = 250_000
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
# Match a word's leading Latin letters, unless the next character could be part of a letter.
_LEADING_LETTERS_PATTERN = (
    rf"^(?P<letters>[{_LETTERS}]+)(?P<rest>|[[:punct:][:digit:]].*)$"
)
_PROBE_TEXT = " One  two,\n\n3 It's\tfour4 . ÉTÉ! Größe-x (señor)"


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once and caches the result.

    Word-level encoding is exact for tokenizers that discard whitespace and case and pass each run
    of letters to the model separately. If a probe text shows that the tokenizer behaves
    differently, the encoder falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._by_word = False
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            self._spelling = {
                ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in _LETTERS
            }
            probe_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
            self._by_word = probe_ids.tolist() == self._ids_of_text(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        if self._by_word:
            return self._encode_words(texts)
        id_lists = [self._ids_of_text(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.array(
            [*map(len, id_lists)]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.Words.of(texts)
        parts = pc.extract_regex(words.vocabulary, _LEADING_LETTERS_PATTERN)
        prefixes = pc.utf8_lower(pc.struct_field(parts, "letters")).fill_null("")
        suffixes = pc.coalesce(pc.struct_field(parts, "rest"), words.vocabulary)
        prefix_ids = self._look_up(prefixes, self._ids_of_letters)
        packed_ids = pc.binary_join_element_wise(
            prefix_ids, self._look_up(suffixes, self._ids_of_text), b""
        )
        data, offsets = arrays.flatten_to_bytes(
            packed_ids.cast(pa.large_binary()).take(words.codes)
        )
        ids = data.view("<u4")
        return (
            ids,
            np.diff(offsets[arrays.lengths_to_offsets(words.words_per_text)])
            // ids.itemsize,
        )

    def _look_up(
        self, pieces: pa.Array, encode_fn: Callable[[str], list[int]]
    ) -> pa.Array:
        """Return the packed token IDs of each piece, calling `encode_fn` on a cache miss."""
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        cache, packed_ids = self._known, []
        encoded = pieces.dictionary_encode()
        for piece in encoded.dictionary.to_numpy(zero_copy_only=False).tolist():
            if (ids := cache.get(piece)) is None:
                ids = cache[piece] = array("I", encode_fn(piece)).tobytes()
            packed_ids.append(ids)
        return pa.array(packed_ids, pa.binary()).take(encoded.indices)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_letters(self, letters: str) -> list[int]:
        pre_tokenized = (
            letters if letters.isascii() else letters.translate(self._spelling)
        )
        return [token.id for token in self._model.tokenize(pre_tokenized)]
