"""Read and write a corpus as entropy-coded token ids, in ascending ``doc_id`` order.

The output folder holds two Parquet datasets, so that Spark commits them safely on any file system:

- ``segments``: one row per group of consecutive whole documents, totalling about ``segment_tokens`` ids. Each row
  has its partition id (``part``), its ``offset`` in that partition, its ``doc_ids`` and ``doc_tokens``, a frequency
  ``table``, and the ``blocks`` encoded with that table (see ``rans``).
- ``parts``: the global ``start`` offset of each partition. It is written last, so it acts as a completion marker.

Each segment has its own table, so the corpus is tokenized only once and tables adapt to local changes of language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from castledger.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
    iter_text_chunks,
)
from castledger.llm.documents import select_id_and_text
from castledger.llm.rans import Block, FrequencyTable, decode_blocks, encode_blocks
from castledger.llm.tokenizing import Encoder, broadcast_encoder, append_end_marker
from castledger.operators.joins import join_lookup, get_shuffle_partitions
from castledger.operators.rows import with_scan_position

_BLOCK_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "states": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "table": pa.binary(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
# Segments are large rows that don't compress further. Small row groups let many tasks read a file in parallel.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    segment_tokens: int = 1 << 21,
    block_tokens: int = 1 << 15,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``folder``, which must be unused.

    Every row is treated as a document, including duplicates. A null text is treated as empty and produces only the
    end id. Null ids sort last, and rows with the same id are ordered by text hash. Other columns are ignored. Empty
    input produces a folder with no documents.
    """
    spark = docs.sparkSession
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    sorted_docs = (
        with_scan_position(
            select_id_and_text(docs, F.xxhash64("text").alias("text_hash"))
        )
        .repartitionByRange(get_shuffle_partitions(docs), *sort_keys, "_position")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encode = partial(
        _encode_partition,
        broadcast_encoder(spark, tokenizer_file),
        end_id,
        segment_tokens,
        block_tokens,
    )
    segments = sorted_docs.mapInArrow(encode, from_arrow_schema(_SEGMENT_SCHEMA))
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

    # An unpartitioned window is safe here because its input has only one row per file.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_sizes = (
        _read_segments(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    partition_starts = partition_sizes.select(
        "part",
        F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)).alias("start"),
    )
    partition_starts.write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all documents into rows of ``doc_id``, global ``start`` offset, ``n_tokens`` and binary ``ids``.

    A checksum mismatch in any block fails the job.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_segments_with_positions(spark, folder).mapInArrow(
        _decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the ids at positions ``[start, stop)`` as rows of ``start, ids``, decoding only the overlapping blocks."""
    partition_bounds = (
        F.max(F.when(F.col("start") <= position, F.col("part")))
        for position in (start, stop)
    )
    first_part, last_part = (
        spark.read.parquet(f"{folder}/parts").agg(*partition_bounds).first()
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    segments = _read_segments_with_positions(spark, folder).where(
        F.col("part").between(first_part or 0, last_part or 0) & overlaps
    )
    return segments.mapInArrow(
        partial(_decode_range, start, stop), "start bigint, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


def _read_segments_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    segments = join_lookup(
        _read_segments(spark, folder), spark.read.parquet(f"{folder}/parts"), "part"
    )
    return segments.withColumn("start", F.col("start") + F.col("offset"))


def _encode_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    segment_tokens: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for segment_chunks in _group_documents_by_segment(
        encoder, end_id, segment_tokens, batches
    ):
        doc_ids, token_counts, token_chunks = zip(*segment_chunks)
        ids = np.concatenate(token_chunks)
        table = FrequencyTable.of(ids)
        segment = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
            "doc_tokens": np.concatenate(token_counts),
            "table": table.to_bytes(),
            "blocks": [
                block._asdict() for block in encode_blocks(ids, table, block_tokens)
            ],
        }
        yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
        offset += len(ids)


def _group_documents_by_segment(
    encoder: Callable[[], Encoder],
    end_id: int,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize documents and yield a list of (document ids, token counts, token ids) chunks for each segment."""
    segment_chunks, buffered_tokens = [], 0
    for chunk in iter_text_chunks(batches):
        ids, offsets = append_end_marker(*encoder().encode(chunk["text"]), end_id)
        token_counts = np.diff(offsets)
        for doc_slice in slice_by_size(token_counts, segment_tokens):
            segment_chunks.append(
                (
                    chunk["doc_id"][doc_slice],
                    token_counts[doc_slice],
                    ids[offsets[doc_slice.start] : offsets[doc_slice.stop]],
                )
            )
            buffered_tokens += token_counts[doc_slice].sum()
            if buffered_tokens >= segment_tokens:
                yield segment_chunks
                segment_chunks, buffered_tokens = [], 0
    if segment_chunks:
        yield segment_chunks


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Block], FrequencyTable]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            [segment] = batch.slice(row_index, 1).to_pylist()
            yield segment, [
                Block(**block) for block in segment["blocks"]
            ], FrequencyTable.from_bytes(segment["table"])


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, blocks, table in _iter_segments(batches):
        offsets = sizes_to_offsets(np.array(segment["doc_tokens"]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(decode_blocks(blocks, table), offsets),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, blocks, table in _iter_segments(batches):
        block_offsets = segment["start"] + sizes_to_offsets(
            np.array([block.length for block in blocks])
        )
        overlapping_indices = np.flatnonzero(
            (block_offsets[:-1] < stop) & (block_offsets[1:] > start)
        )
        ids = decode_blocks([blocks[index] for index in overlapping_indices], table)
        decoded_start = int(block_offsets[overlapping_indices[0]])
        output_start = max(start, decoded_start)
        yield pa.record_batch(
            {
                "start": [output_start],
                "ids": [
                    ids[output_start - decoded_start : stop - decoded_start].tobytes()
                ],
            }
        )
