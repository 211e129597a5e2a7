"""Batch text encoding with the ``tokenizers`` library."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import as_strings

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 32 << 20
_MAX_SUFFIX_CHARS = 4
# The Latin, Greek and Cyrillic letters.
_LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]
_PROBE_TEXT = (
    " It's 12 o'clock,\tisn't it?!\r\n\nNew  York . CAFÉ, ΟΔΟΣ dogs' \u0301 中文 end "
)


class TextEncoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes words
    independently. Most words in a corpus are repeats, so for such a tokenizer each distinct word
    is encoded once and stored in a size-limited cache. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        self._endings: dict[str, list[int]] = {}
        has_word_suffix = bool(getattr(self._model, "end_of_word_suffix", None))
        self._spellings = self._letter_spellings() if has_word_suffix else {}
        self._letters = frozenset(map(chr, self._spellings))
        per_word_ids = [
            token_id
            for word in _PROBE_TEXT.split()
            for token_id in self._ids_of_word(word)
        ]
        self._by_word = has_word_suffix and per_word_ids == self._ids(_PROBE_TEXT)

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the flattened token ids. Null is treated as empty."""
        strings = as_strings(texts)
        if not self._by_word:
            ids = pa.array(map(self._ids, strings), _TOKEN_IDS_TYPE, size=len(strings))
            return np.diff(ids.offsets), ids.values.to_numpy()
        words = pc.ascii_split_whitespace(pa.array(strings, pa.large_string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.diff(ids.offsets.take(words.offsets)), ids.values.to_numpy()

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, encoding only the cache misses."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        encoded = map(self._ids_of_word, new_words.to_numpy(zero_copy_only=False))
        new_ids = pa.array(encoded, _TOKEN_IDS_TYPE, size=len(miss_indices))
        ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a word. Plain letters go directly to the model, at a third of the cost."""
        stem = word.rstrip(string.punctuation)
        suffix = word[len(stem) :]
        if (
            not stem
            or len(suffix) > _MAX_SUFFIX_CHARS
            or not self._letters.issuperset(stem)
        ):
            return self._ids(word)
        if suffix not in self._endings:
            self._endings[suffix] = self._ids(suffix)
        tokens = self._model.tokenize(stem.translate(self._spellings))
        return [token.id for token in tokens] + self._endings[suffix]

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table for letters that normalize the same way anywhere in a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not pre_tokenizer or any(
            token.content[:1].isalpha() for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized_text = normalizer.normalize_str(text) if normalizer else text
            return [
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized_text)
            ]

        normalized_letters = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): normalized
            for letter, normalized in normalized_letters.items()
            if normalized
            and pre_tokenize(f"{letter}a{letter}") == [f"{normalized}a{normalized}"]
        }

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
