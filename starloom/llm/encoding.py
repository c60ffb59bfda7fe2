"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.text_arrays import Spans, TextBatch, lengths_to_bounds, concat_ranges

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 1000
_PUNCTUATION_MARKS = ".,;:!?)*#$%&"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes texts without special tokens. Each task creates its own instance.

    A vocabulary with an end-of-word suffix drops whitespace and encodes each word independently. In that case token
    ids are cached per word, which is several times faster and produces the same output.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if self._word_end:
            vocabulary = self._tokenizer.get_vocab()
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(self._word_end)
                ]
            ] = True
            self._splits_off = bytes(
                char in _PUNCTUATION_MARKS and len(pre_tokenize(f"a{char}")) == 2
                for char in map(chr, range(256))
            )
            self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Nulls are treated as empty strings."""
        if not self._word_end:
            ids_per_text = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in column.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_bounds(np.array([len(ids) for ids in ids_per_text]))

        words = self._words_of(TextBatch.of(column))
        distinct_words, word_indices = words.distinct()
        cache_indices = self._entries(distinct_words.cast(pa.string()))
        lengths = np.diff(self._bounds)[cache_indices][word_indices]
        return (
            self._ids[
                concat_ranges(self._bounds[cache_indices][word_indices], lengths)
            ],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _words_of(self, texts: TextBatch) -> Spans:
        """Split texts into words, separating punctuation from letters where the tokenizer does, for more cache hits."""
        words = texts.words()
        punctuation_offsets = np.flatnonzero(texts.marked(self._splits_off))
        split_points = np.setdiff1d(
            punctuation_offsets[_IS_ASCII_LETTER[texts.data[punctuation_offsets - 1]]],
            texts.bounds,
            assume_unique=True,
        )
        return Spans(
            texts,
            *(
                np.sort(np.append(offsets, split_points), kind="stable")
                for offsets in (words.starts, words.ends)
            ),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(distinct_words.take(misses))).to_numpy()
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chunks = [(self._ids, np.diff(self._bounds))]
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            chunks.append(
                self._encode_words(word_list[start : start + _WORDS_PER_CALL])
            )
        ids, lengths = map(np.concatenate, zip(*chunks))
        self._words, self._ids, self._bounds = (
            pa.concat_arrays([self._words, words]),
            ids,
            lengths_to_bounds(lengths),
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each word."""
        # Encoding one joined string is fastest. Alphabetic words have at least one end-of-word token each, so equal counts imply alignment.
        if all(map(str.isalpha, words)):
            ids = np.array(
                self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids,
                np.uint32,
            )
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
