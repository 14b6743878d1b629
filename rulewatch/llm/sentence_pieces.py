"""SentencePiece encoding and decoding, using a Viterbi search that reuses state across common word prefixes."""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulewatch.llm.batches import (
    Words,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    sizes_to_offsets,
    broadcast_per_worker,
    slice_text_batches,
)
from rulewatch.llm.tokenization import WordEncoder

WORD_BOUNDARY_MARKER = "▁"
# Constants defined by SentencePiece: piece types, model types, and the unknown-character penalty.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0

MAX_CACHE_ENTRIES = 400_000

# Trie node for a word prefix: its longest suffix that could still extend to a piece, its best
# path score, and the last piece on that path.
Node = tuple[str, float, str]


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode each row with the model at ``model_path``, returning ``doc_id``, ``ids`` and ``round_trips``.

    No BOS or EOS tokens are added. ``round_trips`` is true if the ids decode to exactly the input text,
    which fails when the model's normalisation is lossy, e.g. for a literal U+2581. Null and empty
    texts produce no ids. Rows are encoded independently, so there is no shuffle and duplicates are kept.
    """
    model_broadcast = broadcast_per_worker(
        documents.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            ids, offsets = model_broadcast.value.encode(batch["text"])
            round_trips = pc.equal(
                model_broadcast.value.decode(ids, offsets), batch["text"]
            )
            ids_per_text = to_list_array(ids.view("<i4"), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids_per_text,
                    "round_trips": round_trips,
                }
            )

    return select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trips boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Nulls and control ids produce no text, and each invalid UTF-8 byte decodes to U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    model_broadcast = broadcast_per_worker(
        encoded.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            offsets = sizes_to_offsets(batch["ids"].value_lengths().fill_null(0))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": model_broadcast.value.decode(ids, offsets),
                }
            )

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


class SentencePieceModel(WordEncoder):
    """A unigram or BPE model whose pieces never cross word boundaries.

    In a unigram model, a path's score is the sum of its piece scores. BPE scores only define merge
    priority, but the BPE encoding is the unique path on which every adjacent pair of pieces encodes
    to itself in isolation. BPE transitions therefore score 0 for such pairs and -inf otherwise.
    """

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        self._normalizer = SentencePieceProcessor(model_proto=definition)
        model_fields = list(_iter_protobuf_fields(definition))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(v for n, v in model_fields if n == field_number)
                )
            )
            for field_number in (2, 3)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        pieces = [
            (entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
            for entry in entries
        ]
        self._kind = trainer_spec.get(3, UNIGRAM)
        self._adds_mark = normalizer_spec.get(3, 1)
        self._trims = normalizer_spec.get(4, 1)
        if self._kind not in (UNIGRAM, BPE) or any(
            piece_type in (USER_DEFINED, UNUSED)
            or WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
            for text, _, piece_type in pieces
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined, unused or multi-word pieces are read"
            )

        self._scores = {
            text: score for text, score, piece_type in pieces if piece_type == NORMAL
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {
            text[:end] for text in self._scores for end in range(len(text) + 1)
        }
        self._packed = {
            text: struct.pack("<I", piece_id)
            for piece_id, (text, _, _) in enumerate(pieces)
        }
        self._kinds = np.array([piece_type for _, _, piece_type in pieces])
        self._surfaces = pa.array(
            [_piece_to_bytes(text, piece_type) for text, _, piece_type in pieces],
            pa.binary(),
        )
        self._unknown_id = int(np.argmax(self._kinds == UNKNOWN))
        self._has_bytes = BYTE in self._kinds
        self._cuts_lines = not any("\n" in text for text in self._scores)
        self._endings, self._adjoins, self._ids_of = map(
            _BoundedCache, (self._find_endings, self._stay_apart, self._spell)
        )

    def split(self, texts: pa.Array) -> Words:
        """Normalise texts and split before each run of boundary markers, and after newlines if no piece contains one."""
        data, offsets = flatten_bytes(
            pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.large_string()
            )
        )
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        if self._cuts_lines:
            is_word_start[1:] |= data[:-1] == ord("\n")
        return Words.cut(data, offsets, is_word_start)

    def encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        return pa.array(
            self.traverse(words.take(order).to_pylist()), pa.large_binary()
        ).take(np.argsort(order))

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, collapsing consecutive unknown ids into one if the model has no byte fallback."""
        ids, offsets = super().encode(texts, eos_id)
        if self._has_bytes:
            return ids, offsets
        is_unknown = ids == self._unknown_id
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, duplicate_indices), offsets - np.searchsorted(
            duplicate_indices, offsets
        )

    def traverse(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's packed ids. Sorted input visits the word trie depth-first, so each node is scored once."""
        path: list[Node] = [("", 0.0, "")]
        previous_word = ""
        extend_path = (
            self._extend_by_merges if self._kind == BPE else self._extend_by_scores
        )
        for word in words:
            common_prefix_length = 0
            for char, previous_word_char in zip(word, previous_word):
                if char != previous_word_char:
                    break
                common_prefix_length += 1
            del path[common_prefix_length + 1 :]
            for character in word[common_prefix_length:]:
                path.append(extend_path(path, character))
            previous_word, depth, ids = word, len(word), []
            while depth:
                piece = path[depth][2]
                ids.append(self._ids_of[piece])
                depth -= len(piece)
            yield b"".join(ids[::-1])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets``. Control ids emit no text, but a UTF-8 character cannot span one."""
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = []
        for token_start, token_end in pairwise(offsets):
            byte_start = piece_offsets[token_start] + self._count_added_marks(
                ids[token_start:token_end]
            )
            control_offsets = piece_offsets[token_start:token_end][
                self._kinds.take(ids[token_start:token_end]) == CONTROL
            ]
            boundaries = [
                byte_start,
                *control_offsets[control_offsets > byte_start],
                piece_offsets[token_end],
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[begin:end].tobytes())
                    for begin, end in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string())

    def _count_added_marks(self, ids: np.ndarray) -> int:
        """Count the leading boundary markers to strip: the dummy prefix, or one per piece if the model trims whitespace."""
        count = 0
        for piece_id in (
            piece_id for piece_id in ids if self._kinds[piece_id] != CONTROL
        ):
            surface = self._surfaces[piece_id].as_py()
            if (
                not (self._adds_mark or self._trims)
                or self._kinds[piece_id] != NORMAL
                or surface[:1] != b" "
            ):
                break
            count += 1
            if not self._trims or surface != b" ":
                break
        return count

    def _extend_by_scores(self, path: list[Node], character: str) -> Node:
        suffix, pieces = self._endings[path[-1][0] + character]
        path_scores = [
            path[-len(piece)][1] + self._scores.get(piece, self._unknown_score)
            for piece in pieces
        ]
        best_score = max(path_scores)
        return suffix, best_score, pieces[path_scores.index(best_score)]

    def _extend_by_merges(self, path: list[Node], character: str) -> Node:
        suffix, pieces = self._endings[path[-1][0] + character]
        # Exactly one transition is valid, so the last candidate does not need checking.
        for piece in pieces[:-1]:
            if self._adjoins[path[-len(piece)][2], piece]:
                return suffix, 0.0, piece
        return suffix, 0.0, pieces[-1]

    def _find_endings(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a piece prefix, and the candidate final pieces, from longest to single character."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        multichar_pieces = [
            suffix for suffix in suffixes[:-2] if suffix in self._scores
        ]
        return next(suffix for suffix in suffixes if suffix in self._prefixes), (
            *multichar_pieces,
            text[-1],
        )

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE on the pair's characters (highest score first, leftmost on ties) reproduces the pair."""
        symbols = list("".join(pair))
        while merge_scores := [
            self._scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]:
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == [piece for piece in pair if piece]

    def _spell(self, piece: str) -> bytes:
        if piece in self._scores:
            return self._packed[piece]
        if self._has_bytes:
            return b"".join(self._packed[f"<0x{byte:02X}>"] for byte in piece.encode())
        return struct.pack("<I", self._unknown_id)


class _BoundedCache(dict):
    """Memoizes a function, clearing all entries when the cache is full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: object) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(key, self._function(key))


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {UNKNOWN: " ⁇ ", CONTROL: ""}
        .get(piece_type, piece.replace(WORD_BOUNDARY_MARKER, " "))
        .encode()
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message of varint, float and length-delimited fields."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4
            raw, offset = message[offset : offset + size], offset + size
            yield field_number, raw if wire_type == 2 else struct.unpack("<f", raw)[0]
