"""Read and write token ids as compressed binary files, sorted by doc_id.

A file is a sequence of blocks, each containing whole documents. All numbers are little-endian:

    header    "TOK1", then 32-bit integers: vocabulary size, document count, token count, index
              bytes, payload bytes, and the CRC-32 of the token ids as 32-bit integers
    index     three zlib-compressed 64-bit arrays: doc_id deltas, null flags, token counts
    payload   the encoded token ids, see ``range_coder``
    checksum  CRC-32 of the three sections above

Blocks are independent, so they are decoded in parallel and corruption is confined to one block.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit

from zoneplan.llm import storage
from zoneplan.llm.batches import sizes_to_offsets, clean_text, list_array, slice_texts
from zoneplan.llm.ordering import with_exclusive_prefix_sum
from zoneplan.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from zoneplan.llm.tokenizer import Tokenizer
from zoneplan.sources import files
from zoneplan.sources.scratch import materialize

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4s6I")
_CHECKSUM = struct.Struct("<I")
_BLOCKS_PER_TASK = 4
_RANGE_KEY_CHARS = 64


class CorruptBlockError(ValueError):
    """A block is cut short or does not match its checksums."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    eos_id: int,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id`` to each, and write them to a new folder.

    Each doc_id range partition becomes one file, and file names sort in range order. A block ends
    with the document that brings it to ``block_tokens``. Returns path, n_docs, n_tokens and n_bytes
    per file.

    A null or empty text is written as just ``eos_id``. Null doc_ids sort first; rows with the same
    doc_id are all written, ordered by text. Other columns are ignored, and empty input produces no
    token files.
    """
    vocab_size = max(tokenizer.vocabulary, eos_id + 1)
    if eos_id < 0 or vocab_size > MAX_VOCABULARY:
        raise ValueError(f"ids must lie between 0 and {MAX_VOCABULARY - 1}")
    spark = docs.sparkSession
    uri = storage.create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _group_into_blocks(
            _tokenize_batches(batches, tokenizer, eos_id), block_tokens
        )
        if (block := next(blocks, None)) is None:
            return
        path = f"{uri}/part-{TaskContext.get().partitionId():08d}.tok"
        n_docs = 0
        n_tokens = 0
        with storage.create_file(path) as file:
            for block in chain([block], blocks):
                file.write(_serialize_block(block, vocab_size))
                n_docs, n_tokens = n_docs + len(block), n_tokens + len(
                    block["ids"].flatten()
                )
            summary = {
                "path": path,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([summary])

    cleaned_df = docs.select(
        col("doc_id").cast("bigint"), clean_text("text").alias("text")
    )
    # Include a text prefix in the partition key so a heavily skewed doc_id can span partitions.
    partitioned_df = cleaned_df.repartitionByRange(
        "doc_id", left("text", lit(_RANGE_KEY_CHARS))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    schema = "path STRING, n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT"
    summary_df = materialize(
        sorted_df.mapInArrow(write_partition, schema), "token-files"
    )
    files.mark_complete(spark, uri)
    return summary_df


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read one row per document in ``folder``: doc_id, start (global token offset), n_tokens, ids.

    With ``packed``, ids is a binary column of little-endian 32-bit integers instead of an array.
    Raises an error if the folder was not completely written or a block is corrupt.
    """
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    paths_df = storage.list_files(spark, folder, "*.tok")
    blocks_df = paths_df.mapInArrow(
        _list_blocks, "path STRING, offset BIGINT, n_tokens BIGINT"
    )
    blocks_df = materialize(blocks_df, "token-blocks")
    offsets_df = with_exclusive_prefix_sum(
        blocks_df, ["path", "offset"], col("n_tokens"), "start"
    )
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    partitioned_df = offsets_df.repartition(blocks_df.count() // _BLOCKS_PER_TASK + 1)
    return partitioned_df.mapInArrow(partial(_read_blocks, packed=packed), schema)


class _Header(NamedTuple):
    magic: bytes
    vocabulary: int
    n_docs: int
    n_tokens: int
    index_bytes: int
    code_bytes: int
    ids_crc: int

    @classmethod
    def read(cls, file: pa.NativeFile, path: str, offset: int) -> "_Header":
        header = cls(
            *_HEADER.unpack(file.read_at(_HEADER.size, offset).ljust(_HEADER.size))
        )
        if header.magic != _MAGIC or offset + header.block_bytes > file.size():
            raise CorruptBlockError(f"{path} has no whole block at byte {offset}")
        return header

    @property
    def block_bytes(self) -> int:
        return _HEADER.size + self.index_bytes + self.code_bytes + _CHECKSUM.size


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            token_lists = tokenizer(batch["text"][chunk])
            lengths = token_lists.value_lengths().to_numpy()
            ids = np.insert(token_lists.flatten().to_numpy(), lengths.cumsum(), eos_id)
            lists_with_eos = list_array(ids, sizes_to_offsets(lengths + 1))
            yield pa.record_batch(
                [batch["doc_id"][chunk], lists_with_eos], ["doc_id", "ids"]
            )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], block_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = batch["ids"].value_lengths().to_numpy().cumsum()
            n_rows = min(
                cumulative_tokens.searchsorted(remaining_tokens) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], block_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_block(block: pa.RecordBatch, vocab_size: int) -> bytes:
    doc_ids = block["doc_id"]
    ids = block["ids"].flatten().to_numpy().astype("<i4", copy=False)
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    columns = [
        deltas,
        doc_ids.is_null().to_numpy(False),
        block["ids"].value_lengths().to_numpy(),
    ]
    index = zlib.compress(np.array(columns, "<i8").tobytes())
    payload = encode_ids(ids, vocab_size)
    header = (
        _MAGIC,
        vocab_size,
        len(block),
        len(ids),
        len(index),
        len(payload),
        zlib.crc32(ids),
    )
    content = _HEADER.pack(*header) + index + payload
    return content + _CHECKSUM.pack(zlib.crc32(content))


def _deserialize_block(
    path: str, offset: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Read and validate a block, returning its doc_ids, document offsets and token ids."""
    with storage.open_file(path) as file:
        header = _Header.read(file, path, offset)
        raw_block = file.read_at(header.block_bytes, offset)
    content = raw_block[: -_CHECKSUM.size]
    checksum = raw_block[-_CHECKSUM.size :]
    if _CHECKSUM.pack(zlib.crc32(content)) != checksum:
        raise CorruptBlockError(
            f"the block at byte {offset} of {path} does not match its checksum"
        )
    payload_start = _HEADER.size + header.index_bytes
    ids = decode_ids(content[payload_start:], header.n_tokens, header.vocabulary)
    ids = ids.astype("<i4", copy=False)
    if zlib.crc32(ids) != header.ids_crc:
        raise CorruptBlockError(
            f"the block at byte {offset} of {path} decodes to other ids"
        )
    index = np.frombuffer(zlib.decompress(content[_HEADER.size : payload_start]), "<i8")
    deltas, is_null, lengths = index.reshape(3, header.n_docs)
    return pa.array(deltas.cumsum(), mask=is_null > 0), sizes_to_offsets(lengths), ids


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        blocks, offset = [], 0
        with storage.open_file(path) as file:
            while offset < file.size():
                header = _Header.read(file, path, offset)
                blocks.append(
                    {"path": path, "offset": offset, "n_tokens": header.n_tokens}
                )
                offset += header.block_bytes
        yield pa.RecordBatch.from_pylist(blocks)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        doc_ids, token_offsets, ids = _deserialize_block(block["path"], block["offset"])
        if packed:
            byte_offsets = (token_offsets * ids.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            doc_tokens = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        else:
            doc_tokens = list_array(ids, token_offsets)
        columns = [
            doc_ids,
            block["start"] + token_offsets[:-1],
            np.diff(token_offsets),
            doc_tokens,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
