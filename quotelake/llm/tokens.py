"""Tokenize text with a ``tokenizers`` vocabulary, caching token ids per word to avoid re-encoding."""

from __future__ import annotations

import json
import os
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotelake.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from quotelake.settings import SettingError

WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 40
WORDS_PER_CALL = 5_000

# Byte classes. Classes >= VISIBLE are single-byte characters that are guaranteed not to be whitespace.
OTHER, BLANK, LINE_END, NOT_ASCII, VISIBLE, STOP, LETTER = range(7)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if not character.isascii():
        return NOT_ASCII
    if character.isalpha():
        return LETTER
    if character in ".,;:!?":
        return STOP
    return {" ": BLANK, "\n": LINE_END}.get(
        character, VISIBLE if character.isprintable() else OTHER
    )


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))

# Mask of the second-to-last UTF-8 bytes of all non-ASCII whitespace (up to U+3000). U+180E used to be whitespace.
MAY_END_IN_SPACE = np.isin(
    np.arange(256),
    [
        chr(codepoint).encode()[-2]
        for codepoint in range(128, 0x3001)
        if chr(codepoint).isspace() or codepoint == 0x180E
    ],
)


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, including the end, where byte-level BPE always starts a new word.

    The pre-tokenizer regex has no lookbehind and never merges whitespace with preceding text, punctuation with a
    letter, or anything with a single newline. Encoding the pieces therefore gives the same ids as the full text.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    curr_class = byte_classes[1:]
    is_whitespace = (curr_class == BLANK) | (curr_class == LINE_END)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_whitespace & (prev_class >= VISIBLE)) | (
        (curr_class == STOP) & (prev_class == LETTER)
    )
    after_multibyte = np.flatnonzero(is_whitespace & (prev_class == NOT_ASCII)) + 1
    split_mask[after_multibyte] = ~MAY_END_IN_SPACE[data[after_multibyte - 2]]
    split_mask[1:-1] |= (
        split_mask[:-2] & (prev_class == LINE_END) & (curr_class >= VISIBLE)
    )
    return split_mask


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added tokens that splitting could break or affect."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,;:!?")
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes each text like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends the EOS token ``end_id``.

    For byte-level BPE, texts are split into words and only cache misses are sent to the tokenizer, which is
    several times faster. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(config_json))
        self._remembered: dict[str, bytes] = {}
        max_token_id = max(self._tokenizer.get_vocab().values())
        if not 0 <= end_id < 2**32:
            raise SettingError(
                f"end_id must be an unsigned 32-bit number, not {end_id!r}"
            )
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max(max_token_id, end_id) < 2**16 else "<u4")

    @classmethod
    def named(
        cls, file_name: str, end_id: int, tokenizer_dir: str | None = None
    ) -> Encoder:
        """Load ``file_name`` from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with the offsets of the texts in that array."""
        data, text_offsets = unpack_binary(texts, np.uint8)
        split_mask = (
            find_safe_split_points(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = pc.dictionary_encode(pack_binary(data, word_offsets).view(pa.string()))
        ids, id_offsets = unpack_binary(
            self._look_up(np.asarray(words.dictionary)).take(words.indices), self.dtype
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, words: np.ndarray) -> pa.Array:
        """Return the token ids of distinct words as binary values, tokenizing any cache misses.

        The cache keeps the first words seen and never evicts, since frequent words tend to appear early.
        """
        ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        miss_indices = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(miss_indices), WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + WORDS_PER_CALL]
            new_words = words[batch_indices].tolist()
            ids[batch_indices] = new_ids = self._tokenize(new_words)
            if len(self._remembered) < WORD_CACHE_SIZE:
                is_cacheable = (
                    len(word) <= MAX_CACHED_WORD_LENGTH for word in new_words
                )
                self._remembered.update(compress(zip(new_words, new_ids), is_cacheable))
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.asarray(
            pack_binary(np.array(encoding.ids, self.dtype), lengths_to_offsets(lengths))
        )
