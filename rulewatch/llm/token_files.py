"""Store a corpus as token id files with random access to individual documents::

    <corpus_dir>/data/tokens-000012-0000-<attempt>.zst   see ``seekable``
    <corpus_dir>/manifest/                               Parquet, one row per file

Tasks read and write the files directly, so the directory must be on a filesystem that Arrow can access.
For S3, Arrow uses instance or environment credentials, not those in the Hadoop configuration.
Each task attempt writes to unique file names, and the manifest, written last, is the source of truth.
A lost executor can therefore leave an orphaned file, but never causes missing or duplicate data.
"""

import io
import re
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm.batches import (
    ID_TYPE,
    SLICE_BYTES,
    to_binary_array,
    select_id_and_text,
    sizes_to_offsets,
    slice_text_batches,
)
from rulewatch.llm.seekable import FrameReader, FrameWriter
from rulewatch.llm.tokenization import broadcast_encoder
from rulewatch.operators.ordering import with_window_columns
from rulewatch.sources.files import Files
from rulewatch.sources.scratch import materialize
from rulewatch.sources.sinks import STRICT_READ_OPTIONS

# Roll over to a new file when either limit is reached.
TOKENS_PER_FILE = 128 << 20
DOCUMENTS_PER_FILE = 500_000
# The manifest records which blocks of 2 ** BLOCK_BITS doc_ids each file has documents in.
BLOCK_BITS = 12

MANIFEST_SCHEMA = "number long, name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, blocks array<long>"


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop ``s3a://`` or ``s3n://`` URI to Arrow's ``s3://`` scheme."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    eos_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each document's token ids followed by ``eos_id`` in ascending ``doc_id`` order, and return the manifest.

    Token ids use two bytes if the vocabulary fits, otherwise four. A null or empty text is stored as just
    ``eos_id``. Rows with duplicate ``doc_id`` values are all written, sorted by text, and rows with a null
    ``doc_id`` are dropped. Raises ``FileExistsError`` if ``corpus_dir`` already contains a manifest.
    """
    spark = documents.sparkSession
    files = Files(spark, corpus_dir)
    if files.exists(f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds token files")
    data_uri = to_arrow_uri(files.uri(f"{corpus_dir}/data"))
    encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"], eos_id)
            yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(data_uri)
        partition_id = TaskContext.get().partitionId()
        encoded_docs = encode_documents(batches)
        for file_index, first_doc in enumerate(encoded_docs):
            filesystem.create_dir(path)
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex[:12]}.zst"
            )
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(
                    stream, 2 if max(encoder.value.n_ids - 1, eos_id) <= 0xFFFF else 4
                )
                for doc_id, ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, ids)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
            yield pa.RecordBatch.from_pylist(
                [
                    _build_manifest_entry(
                        partition_id << 32 | file_index, file_name, writer
                    )
                ]
            )

    texts = select_id_and_text(documents).dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest_entries = materialize(
        sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA)
    ).withColumn("corpus", F.lit(0))
    running_totals = with_window_columns(
        manifest_entries,
        "corpus",
        "number",
        F.shiftright("number", 40),
        running={"end": F.col("n_tokens")},
    )
    manifest = running_totals.withColumn(
        "start", F.col("end") - F.col("n_tokens")
    ).drop("corpus", "end")
    manifest.write.parquet(f"{corpus_dir}/manifest")
    return read_manifest(spark, corpus_dir)


def _build_manifest_entry(
    file_number: int, file_name: str, writer: FrameWriter
) -> dict:
    return {
        "number": file_number,
        "name": file_name,
        "first_doc_id": writer.doc_ids[0],
        "last_doc_id": writer.doc_ids[-1],
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
        "blocks": sorted({doc_id >> BLOCK_BITS for doc_id in writer.doc_ids}),
    }


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the manifest, one row per file. ``start`` is the total token count of all files with a lower ``number``."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession, corpus_dir: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus-wide token offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` contains little-endian unsigned 32-bit integers. If ``requested_docs`` is given, only the files and
    frames for its ``doc_id`` values are read, and unmatched values are ignored. A checksum mismatch fails the job.
    """
    data_uri = to_arrow_uri(Files(spark, corpus_dir).uri(f"{corpus_dir}/data"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(data_uri)
        for batch in batches:
            for file_name, file_start, doc_ids in zip(*batch.columns):
                with filesystem.open_input_file(f"{path}/{file_name}") as file:
                    stream = (
                        file if doc_ids.is_valid else io.BufferedReader(file, 1 << 20)
                    )
                    yield from _read_document_batches(
                        FrameReader(stream, file_name.as_py()),
                        file_start.as_py(),
                        doc_ids.as_py(),
                    )

    manifest = read_manifest(spark, corpus_dir)
    if requested_docs is None:
        requests = manifest.select(
            "name", "start", F.lit(None).cast("array<long>").alias("doc_ids")
        )
    else:
        doc_id = F.col("doc_id").cast("long")
        lookup_keys = requested_docs.select(
            doc_id, F.shiftright(doc_id, BLOCK_BITS).alias("block")
        ).distinct()
        block_matches = lookup_keys.join(
            manifest.withColumn("block", F.explode("blocks")), "block"
        )
        range_matches = block_matches.filter(
            doc_id.between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        requests = range_matches.groupBy("name", "start").agg(
            F.collect_list("doc_id").alias("doc_ids")
        )
    # Each row is tiny but represents a file read, so repartition by file count rather than data size.
    partitioned_requests = requests.repartitionByRange(max(1, manifest.count()), "name")
    return partitioned_requests.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_document_batches(
    reader: FrameReader, file_start: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = (
        np.arange(len(reader.doc_ids))
        if doc_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
    )
    doc_starts = file_start + sizes_to_offsets(reader.n_tokens)
    batch_indices = (
        sizes_to_offsets(reader.n_tokens[frame_indices])[:-1]
        * ID_TYPE.itemsize
        // SLICE_BYTES
    )
    for batch_frames in filter(
        len, np.split(frame_indices, np.flatnonzero(np.diff(batch_indices)) + 1)
    ):
        ids = np.concatenate(
            [reader.ids(frame_index) for frame_index in batch_frames.tolist()],
            dtype=ID_TYPE,
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_frames],
                "start": doc_starts[batch_frames],
                "n_tokens": reader.n_tokens[batch_frames],
                "ids": to_binary_array(
                    ids, sizes_to_offsets(reader.n_tokens[batch_frames])
                ).cast(pa.binary()),
            }
        )
