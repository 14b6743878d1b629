"""Produce the same token ids as the ``tokenizers`` library, caching the encoding of each distinct pre-token."""

import json
import os
import string
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rulewatch.llm.batches import (
    ID_TYPE,
    Words,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_per_worker,
)

# Each worker clears its cache of encoded words once it exceeds this size.
MEMORY_BYTES = 64 << 20
WORDS_PER_CALL = 256

# Split pattern for vocabularies with end-of-word markers: contractions, letters, single digits, other symbols.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes inferred from the UTF-8 lead byte. VISIBLE is anything known not to be whitespace.
UNSURE, SPACE, VISIBLE, LETTER, DIGIT, MARK = range(6)
# Lead bytes of Latin and Cyrillic letters, and the characters in those ranges that do not behave as letters.
LETTER_LEAD_BYTES = bytes([*range(0xC3, 0xCA), 0xD0, 0xD1])
LETTER_EXCEPTIONS = "×÷İ"
# Lead bytes of non-ASCII whitespace.
SPACE_LEAD_BYTES = bytes([0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"pass the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(ABC):
    """Base class for tokenizers that split texts into words that can be encoded independently."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    @abstractmethod
    def split(self, texts: pa.Array) -> Words:
        """Split non-null texts into words."""

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into one binary value."""

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``eos_id`` to each text if given."""
        words = self.split(texts)
        data, word_offsets = flatten_bytes(
            self._recall(words.distinct).take(words.codes)
        )
        ids = data.view(ID_TYPE)
        offsets = word_offsets[words.offsets] // ID_TYPE.itemsize
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # Building the hash table on the small input and probing with the large cache is faster than the reverse.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self.encode_words(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)


class LibraryEncoder(WordEncoder):
    """An encoder backed by a ``tokenizers`` vocabulary, without BOS/EOS tokens, truncation or padding.

    Texts are split only where the library's pre-tokenizer is guaranteed to split: before whitespace, after
    a single newline, and between letters, digits and punctuation. The library splits the few remaining
    compound pre-tokens. For unsupported tokenizer configurations, each text is treated as one pre-token.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._kinds = _build_char_class_table(
            "'" + "".join(token.content for token in added_tokens)
        )
        self._may_cut = _is_supported_tokenizer(self._tokenizer) and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or self._word_starts(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added_tokens
        )

    def split(self, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        return Words.cut(
            data,
            offsets,
            self._word_starts(data) if self._may_cut else np.zeros(len(data), bool),
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return to_binary_array(np.array(ids, ID_TYPE), sizes_to_offsets(token_counts))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        start_classes = np.frombuffer(bytearray(data).translate(self._kinds), np.uint8)
        lead_indices = np.flatnonzero(data >= 0xC0)
        for first_byte, second_byte in map(str.encode, LETTER_EXCEPTIONS):
            start_classes[
                lead_indices[
                    (data[lead_indices] == first_byte)
                    & (data[lead_indices + 1] == second_byte)
                ]
            ] = VISIBLE
        # A character's class is stored at its first byte in ``start_classes`` and at its last byte in ``end_classes``.
        end_classes = start_classes.copy()
        end_classes[
            lead_indices
            + 1
            + (data[lead_indices] >= 0xE0)
            + (data[lead_indices] >= 0xF0)
        ] = start_classes[lead_indices]
        prev_class = end_classes[:-1]
        next_class = start_classes[1:]
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = (prev_class >= VISIBLE) & (next_class == SPACE) | (
            np.minimum(prev_class, next_class) >= LETTER
        ) & (prev_class != next_class)
        is_word_start[1:] |= (
            is_word_start[:-1] & (data[:-1] == ord("\n")) & (next_class >= VISIBLE)
        )
        return is_word_start


def _build_char_class_table(no_split_chars: str) -> bytes:
    """Build a lookup table from lead byte to character class. Punctuation in ``no_split_chars`` does not trigger a split."""
    char_classes = np.full(256, UNSURE, np.uint8)
    for byte_values, char_class in (
        (range(0xC2, 0x100), VISIBLE),
        (SPACE_LEAD_BYTES, UNSURE),
        (string.punctuation.encode(), MARK),
        (set(no_split_chars.encode()) & set(string.punctuation.encode()), VISIBLE),
        (string.ascii_letters.encode() + LETTER_LEAD_BYTES, LETTER),
        (string.digits.encode(), DIGIT),
        (string.whitespace.encode(), SPACE),
    ):
        char_classes[list(byte_values)] = char_class
    return char_classes.tobytes()


def _get_component_steps(component: object, steps_key: str) -> list[dict]:
    config = (
        json.loads(component.__getstate__())
        if component is not None
        else {steps_key: []}
    )
    return config.get(steps_key, [config])


def _is_supported_tokenizer(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE or the lowercasing variant with end-of-word markers."""
    steps = _get_component_steps(
        tokenizer.normalizer, "normalizers"
    ) + _get_component_steps(tokenizer.pre_tokenizer, "pretokenizers")
    byte_level_pipeline = [
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    ]
    end_of_word_pipeline = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False},
    ]
    return any(
        len(steps) == len(pipeline)
        and all(
            step.items() >= expected.items() for step, expected in zip(steps, pipeline)
        )
        for pipeline in (byte_level_pipeline, end_of_word_pipeline)
    )


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``LibraryEncoder``. The file is read on the driver, so executors do not need access to it."""
    return broadcast_per_worker(spark, LibraryEncoder, Path(path).read_text("utf-8"))
