"""Reader and writer for token id files in the Zstandard seekable format, with one frame per document::

    frame, frame, ...   each document's token ids, little-endian, compressed independently
    skippable frame     the document index: bytes per token id, then each frame's doc_id
    skippable frame     the seek table: compressed size, decompressed size and checksum per frame, then a footer

Any zstd tool can decompress the file to the concatenated token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants defined by the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    """Appends documents to a stream. The output is only readable after ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        content = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        index = np.array([self._id_bytes, *self.doc_ids], "<i8").tobytes()
        self._write(
            _build_skippable_frame(
                SKIPPABLE_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(index),
            ),
            b"",
        )
        footer = struct.pack(FOOTER, len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(ENTRY, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Provides random access to a file's documents. Raises ``OSError`` if any data it reads is corrupt."""

    def __init__(self, stream: BinaryIO, name: str) -> None:
        self._stream, self._name = stream, name
        self._decompressor = zstandard.ZstdDecompressor()
        stream.seek(0, 2)
        footer_offset = stream.tell() - struct.calcsize(FOOTER)
        self._require(footer_offset >= 0, "footer")
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_offset, footer_offset + struct.calcsize(FOOTER))
        )
        table_offset = footer_offset - n_frames * struct.calcsize(ENTRY)
        self._require(
            (flags, magic) == (CHECKSUM_FLAG, FOOTER_MAGIC)
            and 0 < table_offset < footer_offset,
            "footer",
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(self._read(table_offset, footer_offset), "<u4")
            .reshape(-1, 3)
            .T
        )
        self._offsets = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]
        self._require(
            self._offsets[-1] + struct.calcsize(HEADER) == table_offset, "seek table"
        )
        index = self._unpack(
            self._offsets[-2] + struct.calcsize(HEADER),
            self._offsets[-1],
            "list of documents",
        )
        index_values = np.frombuffer(index, "<i8")
        self._id_type = f"<u{index_values[0]}"
        self.doc_ids = index_values[1:]
        self.n_tokens = content_sizes[:-1].astype(np.int64) // index_values[0]

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index``, decompressing only that frame."""
        content = self._unpack(
            self._offsets[frame_index],
            self._offsets[frame_index + 1],
            f"frame {frame_index}",
        )
        self._require(
            _checksum(content) == self._checksums[frame_index], f"frame {frame_index}"
        )
        return np.frombuffer(content, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _unpack(self, start: int, end: int, section: str) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise OSError(f"{self._name} has a damaged {section}") from error

    def _require(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise OSError(f"{self._name} has a damaged {section}")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(content)) + content
