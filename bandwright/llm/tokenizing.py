"""Encode Arrow batches of texts as token ids, given the JSON definition of a `tokenizers` tokenizer."""

import json
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bandwright.llm.words import WHITE_SPACE, lengths_to_offsets, split_words

# Pipeline steps of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LATIN_LETTERS = "".join(
    chr(code)
    for code in (*range(0x41, 0x7B), *range(0xC0, 0x100))
    if chr(code).isalpha()
)
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHED_WORDS = 1 << 19
_WORDS_PER_CALL = 1000


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the definition guarantees that a word's ids are independent of its neighbours, each distinct word is encoded
    once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._is_wordwise = _is_wordwise(json.loads(definition))
        if self._is_wordwise:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN_LETTERS
            }
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text, or an empty list for a null text."""
        if not self._is_wordwise:
            strings = texts.fill_null("").to_pylist()
            return pa.array(
                [
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                    for text in strings
                ],
                _TOKEN_IDS_TYPE,
            )
        words = split_words(texts, WHITE_SPACE, lower=False)
        vocabulary, word_indices = words.dictionary()
        return _concat_lists(
            self._encode_words(vocabulary.view(pa.string())).take(word_indices),
            words.bounds,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, first splitting variants such as "Word," and "word." into a shared stem and punctuation."""
        stems = pc.ascii_rtrim(words, ".,;:!?")
        is_latin = pc.match_substring_regex(stems, f"^[{_LATIN_LETTERS}]+$")
        normalized = pc.if_else(
            is_latin, pc.utf8_lower(pc.if_else(is_latin, stems, "")), words
        )
        suffixes = pc.utf8_ltrim(pc.if_else(is_latin, words, ""), _LATIN_LETTERS)
        interleave_order = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            self._recall(
                pa.concat_arrays([normalized, suffixes]).take(interleave_order)
            ),
            2 * np.arange(len(words) + 1),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Building the hash table on the small batch and probing it with the large cache is cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = pc.match_substring_regex(
            encoded.dictionary.take(misses), f"^[{_LATIN_LETTERS.lower()}]+$"
        )
        is_stem = is_stem.to_numpy(zero_copy_only=False)
        stems = encoded.dictionary.take(misses[is_stem])
        non_stems = encoded.dictionary.take(misses[~is_stem])
        cache_indices[np.append(misses[is_stem], misses[~is_stem])] = len(
            self._words
        ) + np.arange(len(misses))

        # Normalisation and pre-tokenization only remap a lowercase stem's bytes, so map them here and call the model.
        stem_strings = stems.to_numpy(zero_copy_only=False)
        byte_level_stems = [
            stem if stem.isascii() else stem.translate(self._spelling)
            for stem in stem_strings
        ]
        raw_words = [
            word.decode(errors="replace")
            for word in non_stems.cast(pa.binary()).to_pylist()
        ]
        new_ids = _encode_each(self._model_alone, byte_level_stems) + _encode_each(
            self._tokenizer, raw_words
        )
        all_words = pa.concat_arrays([self._words, stems, non_stems])
        all_ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = (
            all_words[:_MAX_CACHED_WORDS],
            all_ids[:_MAX_CACHED_WORDS],
        )
        return all_ids.take(cache_indices[encoded.indices.to_numpy()])


def _is_wordwise(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRETOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _encode_each(tokenizer: Tokenizer, words: list[str]) -> list[pa.Array]:
    chunks = []
    for batch in batched(words, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(batch) + 1)
        )
        chunks.append(
            pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))
        )
    return chunks


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive `offsets`."""
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )
