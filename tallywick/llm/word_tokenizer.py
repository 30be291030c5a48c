"""Fast encoding for ``tokenizers`` vocabularies that ignore case and whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallywick.llm.arrays import to_binary_array, to_byte_buffer

MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  Two\twords,\n or 12 more.. Né. "


class WordTokenizer:
    """Produces the same token ids as ``tokenizers``, but caches the ids of each distinct word.

    Falls back to encoding whole texts if the vocabulary is sensitive to case or whitespace, as
    byte-level vocabularies are.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        self._may_split = self._by_word(probe) == self._separately(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        return (
            self._by_word(texts) if self._may_split else self._separately(texts)
        ).to_pylist()

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words, offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        if len(self._words) > MAX_CACHED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        ids, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[offsets])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of ``distinct_words``, encoding and caching any cache misses."""
        # This argument order builds the hash table from the small batch, not the large cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )

        words = [self._words]
        ids = [self._ids]
        cache_size = len(self._words)
        is_alpha = np.array(pc.utf8_is_alpha(distinct_words), bool)
        for mask, encode in (is_alpha, self._together), (~is_alpha, self._separately):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses], cache_size = cache_size + np.arange(
                len(misses)
            ), cache_size + len(misses)
            for start in range(0, len(misses), _WORDS_PER_CALL):
                words.append(
                    distinct_words.take(misses[start : start + _WORDS_PER_CALL])
                )
                ids.append(encode(words[-1]).cast(pa.large_binary()))
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words as a single text for speed, then split the ids at end-of-word tokens."""
        text = " ".join(words.to_pylist())
        (result,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(result.ids, "<u4")
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._separately(words)
        return to_binary_array(ids, np.append(0, word_ends))

    def _separately(self, texts: pa.Array) -> pa.Array:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        result = self._tokenizer.encode(texts.to_pylist(), **options)
        offsets = np.searchsorted(result.word_ids, np.arange(len(texts) + 1))
        return to_binary_array(np.array(result.ids, "<u4"), offsets)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's offsets into them.

    Initial capitals are lowercased, and trailing periods and commas are split off, to avoid caching
    many variants of the same word.
    """
    data, offsets = to_byte_buffer(texts)
    is_non_space = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    is_letter = (data | 32) - ord("a") < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_non_space[:-1] | (is_letter[:-1] & is_punct[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_non_space)

    # A capital followed by a non-letter, such as a combining accent, may normalize differently.
    lowercased = data.copy()
    lowercased[
        starts[is_letter[starts] & np.append(is_letter, False)[starts + 1]]
    ] |= 32
    word_offsets = np.flatnonzero(is_boundary[np.append(is_non_space, True)])
    return to_binary_array(lowercased[is_non_space], word_offsets).view(
        pa.string()
    ), np.searchsorted(starts, offsets)
