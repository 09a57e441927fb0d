"""Read and write a corpus as files of range-coded token ids.

The output directory contains ``part-<n>.ids`` files, ordered by name, and a Parquet ``index`` of
their blocks, which is committed last. Each file is a sequence of blocks, and documents never span
blocks. The block layout is as follows, with all numbers little-endian:

    header    "IDS1", then as uint32: vocabulary size, document count, token count,
              payload size in bytes, CRC-32 of the ids
    table     per document: doc_id as int64, one-byte null flag (1 if null), token count as uint32
    payload   see :mod:`firmlake.llm.range_coder`
    trailer   CRC-32 of all of the above, as uint32
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import range_coder
from firmlake.llm.arrays import Ragged
from firmlake.llm.documents import IDENTITY, select_texts
from firmlake.llm.tasks import share, slice_text_batches
from firmlake.llm.tokenizing import ENCODING_BYTES, TextEncoder
from firmlake.operators.ranking import range_partition, with_exclusive_prefix_sum
from firmlake.storage.files import Folder
from firmlake.storage.scratch import materialize
from firmlake.storage.task_files import new_file, open_file

IDS_PER_BLOCK = 2**21

_MAGIC = b"IDS1"
_HEADER_FORMAT = "<4s5I"
_DOC_TABLE_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = (
    "file string, offset long, length long, n_tokens long, first_id long, last_id long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids and ``eos_id`` to a new directory, sorted by ``doc_id``.

    Null or empty text produces only the EOS token. Null ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. A block ends after the document that brings it to at
    least ``block_ids`` tokens, regardless of that document's length. Empty input produces an empty
    index.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = Folder(spark, folder).address()
    broadcast_encoder = share(spark, encoder)

    def write_partition(batches):
        tokenized = (
            _encode_documents(batch, broadcast_encoder.value, eos_id)
            for batch in slice_text_batches(batches, ENCODING_BYTES)
        )
        blocks = _group_into_blocks(tokenized, block_ids)
        if first_block := next(blocks, None):
            # Task retries are idempotent: the same rows in the same order produce the same file.
            filename = f"part-{TaskContext.get().partitionId():08}.ids"
            yield _write_file(folder_uri, filename, chain([first_block], blocks))

    sorted_docs = range_partition(select_texts(docs), *IDENTITY).sortWithinPartitions(
        *IDENTITY
    )
    block_metadata = materialize(
        sorted_docs.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)
    )
    index = with_exclusive_prefix_sum(
        block_metadata, "start", ["file", "offset"], weight="n_tokens"
    )
    index.write.parquet(f"{folder}/index")


def read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each block's location, document id range and global token offset (``start``)."""
    return spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )


def read_token_files(block_index: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the documents in a full or filtered block index.

    ``ids`` contains little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``. A
    mismatch in either of a block's checksums fails the job.
    """
    spark = block_index.sparkSession
    folder_uri = Folder(spark, folder).address()

    def read_partition(batches):
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{block['file']}") as file:
                block_bytes = file.read_at(block["length"], block["offset"])
            doc_table, ids = unpack_block(
                block_bytes, f"{block['file']} at byte {block['offset']}"
            )
            yield pa.record_batch(
                {
                    "doc_id": _doc_ids(doc_table),
                    "start": block["start"] + ids.offsets[:-1],
                    "ids": ids.to_bytes(),
                }
            )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return block_index.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def pack_block(doc_table: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize a document table and its concatenated token ids into a block."""
    vocab_size = int(ids.max()) + 1
    payload = range_coder.encode(ids, vocab_size)
    header_fields = (
        vocab_size,
        len(doc_table),
        len(ids),
        len(payload),
        zlib.crc32(ids.astype("<u4")),
    )
    body = (
        struct.pack(_HEADER_FORMAT, _MAGIC, *header_fields)
        + doc_table.tobytes()
        + payload
    )
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block_bytes: bytes, location: str) -> tuple[np.ndarray, Ragged]:
    """Deserialize a block into its document table and token ids; ``location`` is used in errors."""
    body, trailer = block_bytes[:-4], block_bytes[-4:]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != trailer:
        raise ValueError(f"damaged block in {location}")
    _, vocab_size, num_docs, num_tokens, payload_size, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    doc_table = np.frombuffer(
        body, _DOC_TABLE_DTYPE, num_docs, struct.calcsize(_HEADER_FORMAT)
    )
    ids = range_coder.decode(body[-payload_size:], num_tokens, vocab_size).astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            f"the block in {location} decodes to other ids than were written"
        )
    return doc_table, Ragged.of(ids, doc_table["n_tokens"])


def _doc_ids(doc_table: np.ndarray) -> pa.Array:
    return pa.array(doc_table["doc_id"].copy(), mask=doc_table["unnamed"].copy())


def _encode_documents(
    batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> tuple[np.ndarray, ...]:
    ids = encoder.encode(batch["text"])
    doc_table = np.empty(len(batch), _DOC_TABLE_DTYPE)
    doc_table["doc_id"], doc_table["unnamed"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    doc_table["n_tokens"] = ids.lengths + 1
    return doc_table, np.insert(ids.values, ids.offsets[1:], eos_id)


def _group_into_blocks(tokenized: Iterable[tuple], block_ids: int) -> Iterator[tuple]:
    """Regroup ``(doc_table, ids)`` batches into blocks without splitting documents."""
    doc_table = np.empty(0, _DOC_TABLE_DTYPE)
    ids = np.empty(0, np.int32)
    for batch_table, batch_ids in tokenized:
        doc_table = np.concatenate([doc_table, batch_table])
        ids = np.concatenate([ids, batch_ids])
        while len(ids) >= block_ids:
            end_offsets = np.cumsum(doc_table["n_tokens"], dtype=np.int64)
            last_doc = np.searchsorted(end_offsets, block_ids)
            yield doc_table[: last_doc + 1], ids[: end_offsets[last_doc]]
            doc_table = doc_table[last_doc + 1 :]
            ids = ids[end_offsets[last_doc] :]
    if len(doc_table):
        yield doc_table, ids


def _write_file(folder: str, filename: str, blocks: Iterable[tuple]) -> pa.RecordBatch:
    index_entries = []
    with new_file(folder, filename) as file:
        for doc_table, ids in blocks:
            doc_id_range = _doc_ids(doc_table[[0, -1]]).to_pylist()
            index_entries.append(
                (
                    file.tell(),
                    file.write(pack_block(doc_table, ids)),
                    len(ids),
                    *doc_id_range,
                )
            )
    numeric_columns = (pa.array(column, pa.int64()) for column in zip(*index_entries))
    column_names = ["file", "offset", "length", "n_tokens", "first_id", "last_id"]
    return pa.record_batch(
        [pa.repeat(filename, len(index_entries)), *numeric_columns], names=column_names
    )
