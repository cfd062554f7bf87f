"""Compute token ids and sentence boundaries from a serialized ``tokenizers`` tokenizer."""

from __future__ import annotations

import re
import string
import struct
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
SENTENCE_TERMINATORS = ".!?"
SENTENCE_END_PATTERN = re.compile(rf"(?<=[{SENTENCE_TERMINATORS}])\s|\n")
ENCODE_BATCH_BYTES = 2 << 20
MAX_CACHED_WORDS = 600_000
# Exclusive upper bound of the main Latin, Greek and Cyrillic Unicode blocks.
ALPHABETIC_CODE_POINT_LIMIT = 0x500


class TokenizedBatch(NamedTuple):
    """Concatenated token ids of a batch, with the end offset of each text and each sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class SentenceEncoder:
    """Tokenize texts and locate their sentence boundaries.

    The ids are identical to those from encoding each whole text without special tokens. A sentence
    ends at the end of a line, or at a word that ends in a sentence terminator.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = (
            WordTokenCache(self.tokenizer)
            if _drops_whitespace(self.tokenizer)
            else None
        )

    def encode(self, texts: pa.StringArray) -> TokenizedBatch:
        """Encode texts in small batches, since splitting into words multiplies memory usage."""
        encode_batch = self._by_text if self.words is None else self._by_word
        batch_indices = (
            np.cumsum(pc.binary_length(texts).to_numpy()) // ENCODE_BATCH_BYTES
        )
        boundaries = [0, *(np.flatnonzero(np.diff(batch_indices)) + 1), len(texts)]
        batches, token_offset = [], 0
        for start, end in pairwise(boundaries):
            ids, text_ends, sentence_ends = encode_batch(texts[start:end])
            batches.append(
                (ids.copy(), text_ends + token_offset, sentence_ends + token_offset)
            )
            token_offset += len(ids)
        pa.default_memory_pool().release_unused()
        return TokenizedBatch(*map(np.concatenate, zip(*batches)))

    def _by_text(self, texts: pa.StringArray) -> TokenizedBatch:
        ids, text_ends, sentence_ends = [], [0], []
        for raw_text in texts.view(pa.binary()):
            text = raw_text.as_py().decode(errors="replace")
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            sentence_breaks = [
                match.start() for match in SENTENCE_END_PATTERN.finditer(text)
            ]
            token_starts = [start for start, _ in encoding.offsets]
            sentence_ends.append(
                text_ends[-1] + np.searchsorted(token_starts, sentence_breaks)
            )
            text_ends.append(text_ends[-1] + len(token_starts))
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        return TokenizedBatch(
            np.concatenate(ids), np.array(text_ends[1:]), np.concatenate(sentence_ends)
        )

    def _by_word(self, texts: pa.StringArray) -> TokenizedBatch:
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.flatten())
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        self.words.make_room()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([*map(self.words.__getitem__, unique_words)], pa.binary()).take(
            dict_encoded.indices
        )
        _, offsets_buffer, data_buffer = ids.buffers()
        word_ends = (
            np.frombuffer(offsets_buffer, np.int32, len(ids) + 1)
            // TOKEN_ID_DTYPE.itemsize
        )
        line_ends = word_ends[words.offsets.to_numpy()]
        has_terminator = reduce(
            pc.or_,
            (
                pc.ends_with(dict_encoded.dictionary, char)
                for char in SENTENCE_TERMINATORS
            ),
        )
        sentence_end_mask = has_terminator.take(dict_encoded.indices).to_numpy(
            zero_copy_only=False
        )
        return TokenizedBatch(
            np.frombuffer(data_buffer, TOKEN_ID_DTYPE, word_ends[-1]),
            line_ends[lines.offsets.to_numpy()[1:]],
            np.concatenate([line_ends, word_ends[1:][sentence_end_mask]]),
        )


class WordTokenCache(dict):
    """Cache of packed token ids by word, for tokenizers that drop whitespace.

    Such tokenizers encode each word independently, and most words in a corpus are repeats. Most
    cache misses are plain letters with optional trailing punctuation. If probing shows that the
    tokenizer normalizes those letters one by one, a fast path calls its model directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        normalized = {
            char: "".join(self._pieces(char))
            for char in map(chr, range(ALPHABETIC_CODE_POINT_LIMIT))
        }
        letters = [
            char
            for char, piece in normalized.items()
            if char.isalpha()
            and self._pieces(f"{char}a{char * 2}") == [f"{piece}a{piece * 2}"]
        ]
        punctuation = [
            char
            for char in string.punctuation
            if self._pieces(f"a{char}") == ["a", char]
        ]
        self.spelling = {ord(char): normalized[char] for char in letters}
        self.folds_case = (
            string.ascii_uppercase.translate(self.spelling) == string.ascii_lowercase
        )
        # Words never contain a newline; it only keeps the character classes from being empty.
        letter_class, punct_class = (
            f"[{re.escape(''.join(chars))}\n]" for chars in (letters, punctuation)
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        matches_added_token = any(
            re.fullmatch(f"{letter_class}*{punct_class}*", token)
            for token in added_tokens
        )
        self.as_plain = re.compile(
            "(?!)" if matches_added_token else f"{letter_class}+({punct_class}*)"
        ).fullmatch

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = self.as_plain(text)
        if not plain_match:
            ids = _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif punct_length := len(plain_match[1]):
            ids = self[word[:-punct_length]] + self[word[-punct_length:]]
        elif self.folds_case and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = _pack_ids(
                [token.id for token in self.merge(text.translate(self.spelling))]
            )
        self[word] = ids
        return ids

    def make_room(self) -> None:
        """Evict the newest entries when over capacity, since frequent words are cached early."""
        if len(self) > MAX_CACHED_WORDS:
            while len(self) > MAX_CACHED_WORDS * 0.9:
                self.popitem()

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


@lru_cache(maxsize=1)
def sentence_encoder(definition: str) -> SentenceEncoder:
    """Return this worker's cached encoder, so that its word cache is reused across tasks."""
    return SentenceEncoder(definition)


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe_words = ["It's", "a", "test,", "-", "42", "7", "naïve."]
    per_word_ids = [token_id for word in probe_words for token_id in encode(word)]
    return all(
        encode(separator.join(probe_words)) == per_word_ids
        for separator in string.whitespace
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
