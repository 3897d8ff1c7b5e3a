"""Batch text tokenization using a Hugging Face `tokenizers` file.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. Spark transfers
these much faster than arrays, and a training job can read them with `numpy.frombuffer`.
"""

import json
from functools import cached_property
from itertools import pairwise
from os.path import abspath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.files import HadoopPath
from tickloom.llm.batches import MEBIBYTE, to_binary_array, to_bytes_and_offsets
from tickloom.llm.sharing import broadcast_with_code

ID_TYPE = np.dtype("<u4")

# Size limit of each worker's word cache, and the size of its hash index.
_MAX_CACHE_BYTES = 16 * MEBIBYTE
_SLOT_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Latin, Greek and Cyrillic letters after an optional space are one word to a byte-level tokenizer.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ωА-я]+\z"

# Byte-level vocabularies map each unprintable byte to a character starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast an `Encoder` so that executors do not need access to the tokenizer file.

    A path without a scheme refers to a local file on the machine that submits the job.
    """
    path = str(tokenizer_file)
    hadoop_path = HadoopPath(
        spark, path if "://" in path else f"file://{abspath(path)}"
    )
    return broadcast_with_code(spark, Encoder(hadoop_path.read_text()))


class Encoder:
    """Caching encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer encodes each word independently, so texts are split into words and only
    cache misses are tokenized. Any other tokenizer receives whole texts. Padding and truncation
    are disabled regardless of the tokenizer config.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_word = _encodes_words_independently(config)
        added_token_text = "".join(
            token["content"] for token in config.get("added_tokens") or []
        )
        self._in_added_tokens = np.frombuffer(added_token_text.encode(), np.uint8)
        self._words = self._ids = pa.array([b""], pa.binary())

    @cached_property
    def _index(self) -> np.ndarray:
        return np.zeros(2**_SLOT_BITS, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and counts per text."""
        # Arrow's memory pool would otherwise retain the buffers freed as the word cache grows.
        pa.default_memory_pool().release_unused()
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = (
            self._word_cuts(data, offsets) if self._by_word else np.unique(offsets)
        )
        encoded, encoded_offsets = to_bytes_and_offsets(
            self._look_up(
                to_binary_array(data, boundaries), _hash_words(data, boundaries)
            )
        )
        token_offsets = (
            encoded_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        return (
            np.insert(encoded.view(ID_TYPE), token_offsets[1:], eos_id),
            np.diff(token_offsets) + 1,
        )

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of word boundaries no token can span.

        A word boundary lies between a visible character and whitespace, or between a letter and a
        symbol (ASCII punctuation or digit).
        """
        # Match the last byte of an ASCII or Latin-1 letter, excluding symbols U+00D7 and U+00F7.
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_visible = data - np.uint8(0x21) < 0x5E
        is_symbol = is_visible & ~is_letter
        is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
        # In non-ASCII whitespace, the second-to-last byte is 0xC2 or at most 0xA0.
        is_visible[1:] |= (data[1:] >= 0x80) & (data[:-1] > 0xA0) & (data[:-1] != 0xC2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        symbol_offsets = np.flatnonzero(is_letter[:-1] & is_symbol[1:]) + 1
        is_boundary[symbol_offsets] = ~np.isin(
            data[symbol_offsets], self._in_added_tokens
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        """Return each word's token ids. On a hash collision, the cached word keeps its slot."""
        cache_indices = self._index.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        empty_slot_misses = misses[cache_indices[misses] == 0]
        new_words = words.take(misses).dictionary_encode()
        cache_indices[misses] = len(self._words) + new_words.indices.to_numpy()
        ids = pa.concat_arrays(
            [self._ids, self._ask_library(new_words.dictionary.cast(pa.string()))]
        )
        if self._words.nbytes + new_words.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.dictionary]),
                ids,
            )
            self._index[slots[empty_slot_misses]] = cache_indices[empty_slot_misses]
        return ids.take(cache_indices)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        """Tokenize cache misses. Single words call the model directly, which is twice as fast."""
        data, offsets = to_bytes_and_offsets(words)
        byte_to_unicode = np.arange(256, dtype="<u2")
        byte_to_unicode[_UNPRINTABLE_BYTES] = np.arange(
            256, 256 + len(_UNPRINTABLE_BYTES)
        )
        byte_level_text = byte_to_unicode[data].tobytes().decode("utf-16-le")
        single_word_mask = (
            np.asarray(pc.match_substring_regex(words, _SINGLE_WORD_PATTERN))
            & self._by_word
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        token_offsets = [0]
        for is_single_word, (start, end) in zip(
            single_word_mask.tolist(), pairwise(offsets.tolist())
        ):
            if is_single_word:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                text = data[start:end].tobytes().decode()
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            token_offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, ID_TYPE), np.array(token_offsets) * ID_TYPE.itemsize
        )


def _hash_words(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash each word to an index slot using its first and last eight bytes."""
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    excess_bits = (64 - 8 * np.minimum(np.diff(boundaries), 8)).view(np.uint64)
    prefix, suffix = (
        byte_windows[starts] << excess_bits
        for starts in (boundaries[:-1], np.maximum(boundaries[:-1], boundaries[1:] - 8))
    )
    hashes = (prefix >> excess_bits) * _HASH_MULTIPLIER + suffix
    return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(
        np.int64
    )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(map(_is_context_dependent, config.get("added_tokens") or []))
    )


def _is_context_dependent(added_token: dict) -> bool:
    has_whitespace = any(map(str.isspace, added_token["content"]))
    return has_whitespace or any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
