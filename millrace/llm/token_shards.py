"""Write and read a corpus as shards of bit-packed token ids.

A folder contains shards in the :mod:`millrace.llm.bitpacking` format and a Parquet table,
``manifest``, that lists them. The manifest is written last and serves as the completion marker.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import text_slices
from millrace.llm.bitpacking import PackedFile, PackedWriter, required_bit_width
from millrace.llm.files import create_file, open_file, get_num_file_partitions
from millrace.llm.tokenizing import TextEncoder
from millrace.storage import Folder

_MAX_BATCH_TEXT_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 19
_SHARDS_SCHEMA = "file string, documents long, tokens long"


def write_token_shards(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write shards sorted by document id.

    ``folder`` must be empty and accessible to all executors. ``tokenizer_file`` is a
    ``tokenizers`` JSON file, read on the driver. A task rolls over to a new shard once the current
    one reaches ``shard_tokens`` tokens. Returns the manifest: ``file``, ``documents``, ``tokens``
    and ``start``, the total number of tokens in all preceding shards.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all written, in a deterministic order. Other columns are ignored, and empty
    input produces no shards.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} isn't empty")
    folder_uri = folder.uri
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = required_bit_width(max(end_id, TextEncoder(definition).largest_id()))
    # Worker processes reuse a broadcast across tasks, which preserves the encoder's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"]
            )
        for batch in batches:
            for chunk in text_slices(
                batch["text"], min(_MAX_BATCH_TEXT_BYTES, shard_tokens)
            ):
                lengths, ids = worker_state.value["encoder"].encode(
                    batch["text"][chunk]
                )
                doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
                yield doc_ids, lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)
        pa.default_memory_pool().release_unused()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{shard_index:05d}.bin"
            )
            with create_file(f"{folder_uri}/{file_name}") as stream:
                shard = PackedWriter(stream, bit_width)
                for encoded_batch in chain([first_batch], encoded_batches):
                    shard.append(*encoded_batch)
                    if shard.tokens >= shard_tokens:
                        break
                shard.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [shard.documents],
                    "tokens": [shard.tokens],
                }
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    (
        docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            docs[text_column].alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARDS_SCHEMA)
        .withColumn("start", start_offset)
        .write.parquet((folder / "manifest").path)
    )
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        (folder / "manifest").path
    )


def read_token_shards(folder: Folder, as_bytes: bool = False) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a completed folder.

    ``start`` is the document's token offset in the corpus. ``ids`` is an array or, with
    ``as_bytes``, a binary value of little-endian unsigned 32-bit integers.
    """
    folder_uri = folder.uri

    def read_documents(
        shard: PackedFile, shard_offset: int, start: int, stop: int
    ) -> pa.RecordBatch:
        starts = shard.starts[start : stop + 1]
        ids = shard.read(starts[0], starts[-1])
        offsets = (starts - starts[0]).astype(np.int32)
        if as_bytes:
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            ids_column = pa.Array.from_buffers(pa.binary(), stop - start, buffers)
        else:
            ids_column = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
        columns = [
            shard.doc_ids[start:stop],
            shard_offset + starts[:-1],
            np.diff(starts),
            ids_column,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as stream:
                shard = PackedFile(stream)
                _, bounds = np.unique(
                    shard.starts[:-1] // _READ_BATCH_TOKENS, return_index=True
                )
                for start, stop in zip(
                    bounds.tolist(), [*bounds[1:].tolist(), len(shard.doc_ids)]
                ):
                    yield read_documents(shard, entry["start"], start, stop)

    manifest = read_manifest(folder)
    ids_type = "binary" if as_bytes else "array<long>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return manifest.repartition(get_num_file_partitions(manifest)).mapInArrow(
        read_partition, schema
    )
