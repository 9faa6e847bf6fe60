"""Tokenize batches of texts, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flagfall.llm.batches import lengths_to_offsets

MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 4_096
_PROBE_TEXT = "A probe, it's  12\twords\n\nor só: don't ! x y"

# A plain word is Latin-1 letters and optional trailing punctuation; normalization only changes case.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class Encoder:
    """Encodes texts to token ids using a ``tokenizers`` file, without adding special tokens.

    A few frequent words make up most of a corpus, so ids are cached per word if a probe shows that
    the tokenizer drops whitespace and no token spans it. Otherwise, texts are encoded whole.
    Normalization and pre-tokenization dominate the cost of a cache miss, so plain words go directly
    to the tokenizer's model, provided a probe covering every plain character yields the same ids.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._text_ids, _PROBE_TEXT.split()))
        self._words_stand_alone = self._text_ids(_PROBE_TEXT) == list(per_word_ids)
        self._model_takes_plain_words = all(
            self._plain_ids(letters, punctuation)
            == self._text_ids(letters + punctuation)
            for letters in (_LETTERS, *_LETTERS)
            for punctuation in ("", _PUNCTUATION, *_PUNCTUATION)
        )
        self._words = pa.array([], pa.large_string())
        self._ids = _to_arrow_id_lists([])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. A null text yields an empty array."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._words_stand_alone:
            return [np.array(self._text_ids(text.as_py()), "<u4") for text in texts]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        return np.split(
            ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            keep_count = MAX_REMEMBERED_WORDS * 3 // 4
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = (
            _to_arrow_id_lists(map(self._word_ids, batch.to_pylist()))
            for batch in batches
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _word_ids(self, word: str) -> list[int]:
        if self._model_takes_plain_words and (
            plain_match := _PLAIN_WORD.fullmatch(word)
        ):
            return self._plain_ids(*plain_match.groups())
        return self._text_ids(word)

    def _plain_ids(self, letters: str, punctuation: str) -> list[int]:
        model = self._tokenizer.model
        symbols = letters.lower()
        if not symbols.isascii():
            symbols = symbols.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        tokens = model.tokenize(symbols)
        if punctuation:
            tokens += model.tokenize(punctuation)
        return [token.id for token in tokens]

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _to_arrow_id_lists(id_lists: Iterable[list[int]]) -> pa.Array:
    id_lists = list(id_lists)
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return pa.LargeListArray.from_arrays(offsets, np.fromiter(chain(*id_lists), "<u4"))
