"""Test token file round trips, conformance to the Zstandard seekable format, and corruption detection."""

import io
import struct

import numpy as np
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from rulewatch.llm import jobs
from rulewatch.llm.seekable import FrameReader, FrameWriter
from rulewatch.llm.token_files import to_arrow_uri, read_token_files, write_token_files
from rulewatch.llm.tokenization import get_vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts

TOKEN_IDS = {-3: [1, 2], 10: [70_000, 5, 6], 11: [9]}


def make_token_file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, 4)
    for doc_id, ids in TOKEN_IDS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_file_is_valid_zstandard_with_seek_table():
    content = make_token_file()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == [1, 2, 70_000, 5, 6, 9]
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    compressed_size, decompressed_size, checksum = struct.unpack_from(
        "<III", content, len(content) - 9 - 4 * 12
    )
    assert (
        zstandard.decompress(content[:compressed_size])
        == decompressed[:decompressed_size]
    )
    assert checksum == xxhash.xxh64_intdigest(decompressed[:8]) % 2**32


def test_corrupt_frame_does_not_affect_other_documents():
    content = make_token_file().replace(
        struct.pack("<I", 70_000), struct.pack("<I", 70_001)
    )
    reader = FrameReader(io.BytesIO(content), "sample")
    assert reader.doc_ids.tolist() == list(TOKEN_IDS)
    assert [reader.ids(frame).tolist() for frame in (2, 0)] == [[9], [1, 2]]
    with pytest.raises(OSError, match="damaged frame 1"):
        reader.ids(1)


@pytest.mark.parametrize("cut", [slice(0, 0), slice(0, -1), slice(3, None)])
def test_rejects_truncated_file(cut):
    with pytest.raises(OSError, match="damaged"):
        FrameReader(io.BytesIO(make_token_file()[cut]), "sample")


def test_corpus_round_trips_with_full_scan_and_id_lookup(spark, tmp_path):
    vocab_path = get_vocabulary_path(jobs.BYTE_VOCABULARY)
    output_dir = str(tmp_path / "token files")
    rows = [
        (1000 * (7 * i % 59) - 5000, text) for i, text in enumerate(make_mixed_texts())
    ] + [(3, "twice")] * 2
    manifest_df = write_token_files(
        documents(spark, [*rows, (None, "no id")]),
        output_dir,
        vocab_path,
        2,
        file_tokens=2000,
    )
    assert manifest_df.count() > 3
    (
        tmp_path / "token files" / "data" / "tokens-000000-0000-abandoned.zst"
    ).write_bytes(b"half written")

    tokenizer = Tokenizer.from_file(vocab_path)
    expected = []
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "").ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert_rows(read_token_files(spark, output_dir), expected)
    requested_ids = [-5000, 3, 3, 9000, 9001, 10**12, None]
    requests_df = spark.createDataFrame(
        [(doc_id,) for doc_id in requested_ids], "doc_id long"
    )
    assert_rows(
        read_token_files(spark, output_dir, requests_df),
        [row for row in expected if row[0] in requested_ids],
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocab_path, 2)


def test_to_arrow_uri_rewrites_only_hadoop_s3_schemes():
    assert {
        to_arrow_uri(f"{scheme}://example/tokens") for scheme in ("s3", "s3a", "s3n")
    } == {"s3://example/tokens"}
    assert (
        to_arrow_uri("hdfs://example:8020/s3a/tokens")
        == "hdfs://example:8020/s3a/tokens"
    )


def test_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        get_vocabulary_path(jobs.BYTE_VOCABULARY),
        2,
    )
    assert_rows(read_token_files(spark, str(tmp_path)), [])
