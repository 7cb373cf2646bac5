"""Store token ids as Arrow files of fixed-length sequences that a training job can memory-map.

A folder contains shard files and a Parquet ``manifest``. Each shard is an Arrow IPC stream plus the file format's
footer, which indexes every batch. All batches except the last have the same number of rows, one sequence per row:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. The mask is false for padding at the end of a shard.
- ``documents`` lists documents starting in the sequence: ``doc_id``, ``offset`` in the sequence and ``n_tokens``.

Each task attempt writes to a unique file name, and only attempts that Spark commits are recorded in the manifest.
A lost executor can therefore leave an orphaned file, but never a missing or duplicate document.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64, zeroifnull

from orderlake.llm.documents import doc_id, sanitize_text
from orderlake.llm.tasks import Batches, Columns, map_columns, map_rows, text_slices
from orderlake.llm.tokenizing import Encoder
from orderlake.sources.files import HadoopPath

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_TOKENS_PER_BATCH = 2**19


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    eos_id: int,
    sequence_length: int = 2_048,
    order_by: str | None = None,
) -> "TokenFiles":
    """Tokenize each text, append ``eos_id``, and pack the token ids into sequences in ascending ``doc_id`` order.

    Rows are not deduplicated, so documents repeated by a mixture stay repeated. Ties on id are broken by a hash of
    the text, and null ids sort last. A null or empty text produces only the EOS token, and a long text spans as many
    sequences as needed. Empty input produces a manifest with no shards. Other columns are ignored. One shard is
    written per shuffle partition, and the write fails if the folder already has a manifest.

    If ``order_by`` is set (e.g. to a mixture's ``progress``), rows are sorted by that column before the id, nulls last.
    """
    if sequence_length < 1 or not 0 <= eos_id < encoder.vocabulary_size:
        raise ValueError(
            "The sequence length must be positive, and the end id one of the tokenizer's ids."
        )
    spark = documents.sparkSession
    output_path = HadoopPath(spark, folder)
    output_path.make_folder()
    folder = output_path.qualified()
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Batches) -> Iterator[Columns]:
        slices = text_slices(batches)
        first_slice = next(slices, None)
        if first_slice is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        with closing(
            _ShardWriter(
                f"{folder}/{filename}",
                encoder_bc.value.id_type,
                sequence_length,
                eos_id,
            )
        ) as writer:
            for batch in chain([first_slice], slices):
                token_ids, token_counts = encoder_bc.value.encode(batch["text"])
                writer.add(
                    batch["doc_id"],
                    np.insert(token_ids, np.cumsum(token_counts), eos_id),
                    token_counts + 1,
                )
        yield [shard_id], [filename], [writer.n_documents], [writer.n_tokens], [
            -(-writer.n_tokens // sequence_length)
        ]

    rank_cols = [col(order_by).alias("rank")] if order_by else []
    texts_df = documents.select(*rank_cols, doc_id(), sanitize_text()).withColumn(
        "tie", xxhash64("text")
    )
    sort_cols = [
        col(name).asc_nulls_last() for name in texts_df.columns if name != "text"
    ]
    sorted_df = (
        texts_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    map_columns(sorted_df, write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return TokenFiles(spark, folder)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard with its ``path``, counts, and global token and sequence offsets."""
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{self.folder}/manifest")
            .withColumn(
                "path",
                concat(
                    lit(f"{HadoopPath(self.spark, self.folder).qualified()}/"), "file"
                ),
            )
            .withColumn(
                "first_token", zeroifnull(F.sum("n_tokens").over(preceding_shards))
            )
            .withColumn(
                "first_sequence",
                zeroifnull(F.sum("n_sequences").over(preceding_shards)),
            )
        )

    def documents(self) -> DataFrame:
        """Read the shards and return one row per document.

        ``start`` is the document's global token offset, ``n_tokens`` includes the EOS token, and ``ids`` holds the
        token ids packed as little-endian unsigned 32-bit integers.
        """

        def read_documents(shards: Iterator[tuple]) -> Iterator[tuple]:
            for path, first_token in shards:
                with closing(Shard(path)) as shard:
                    for document_id, start, count in shard.documents():
                        yield document_id, first_token + start, count, shard.ids(
                            start, count
                        ).astype("<u4").tobytes()

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_rows(self._task_each("first_token"), read_documents, schema)

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its global ``sequence`` index, ``input_ids`` and ``attention_mask``."""

        def read_sequences(batches: Batches) -> Iterator[Columns]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                offset = row["first_sequence"]
                with closing(Shard(row["path"])) as shard:
                    for batch in shard.batches():
                        yield np.arange(offset, offset + len(batch)), batch[
                            "input_ids"
                        ], batch["attention_mask"]
                        offset += len(batch)

        schema = "sequence bigint, input_ids array<int>, attention_mask array<boolean>"
        return map_columns(self._task_each("first_sequence"), read_sequences, schema)

    def _task_each(self, offset_col: str) -> DataFrame:
        shards_df = self.shards().select("path", offset_col)
        return shards_df.repartition(max(1, shards_df.count()))


class Shard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str) -> None:
        fs, path = _resolve_file_system(path)
        self._file = fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._file)
        self._held = 0, self._reader.get_batch(0)
        self._rows_per_batch = len(self._held[1])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._rows_per_batch + len(self._batch(last_batch_idx))

    def __getitem__(self, sequence_idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask. Both are views of the file."""
        batch_idx, row_idx = divmod(sequence_idx, self._rows_per_batch)
        if not 0 <= batch_idx < self._reader.num_record_batches:
            raise IndexError(sequence_idx)
        batch = self._batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids (at least one) from shard offset ``start``, spanning sequences if needed."""
        batch_size = self._rows_per_batch * self.sequence_length
        chunks = []
        for batch_idx in range(
            start // batch_size, (start + count - 1) // batch_size + 1
        ):
            offset = start - batch_idx * batch_size
            chunks.append(
                self._batch(batch_idx)["input_ids"].values.to_numpy()[
                    max(0, offset) : offset + count
                ]
            )
        return chunks[0] if len(chunks) == 1 else np.concatenate(chunks)

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """Yield each document's id, token offset within the shard and token count."""
        docs_by_sequence = chain.from_iterable(
            batch["documents"].to_pylist() for batch in self.batches()
        )
        for sequence_idx, docs in enumerate(docs_by_sequence):
            for doc in docs:
                yield doc["doc_id"], sequence_idx * self.sequence_length + doc[
                    "offset"
                ], doc["n_tokens"]

    def batches(self) -> Batches:
        return map(self._batch, range(self._reader.num_record_batches))

    def close(self) -> None:
        self._file.close()

    def _batch(self, batch_idx: int) -> pa.RecordBatch:
        if self._held[0] != batch_idx:
            self._held = batch_idx, self._reader.get_batch(batch_idx)
        return self._held[1]


class _ShardWriter:
    """Packs documents into sequences, buffering only the token ids of the current incomplete batch."""

    def __init__(
        self, path: str, id_type: np.dtype, sequence_length: int, pad_id: int
    ) -> None:
        self._document = pa.struct(
            {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
        )
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "documents": pa.list_(self._document),
            }
        )
        fs, path = _resolve_file_system(path)
        self._file = fs.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._file, self._schema)
        self._length = sequence_length
        self._pad_id = pad_id
        self._batch_size = (
            max(1, _TOKENS_PER_BATCH // sequence_length) * sequence_length
        )
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._counts = np.empty(0, np.int64)
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(
            self._starts, len(self._ids) + np.cumsum(token_counts) - token_counts
        )
        self._counts = np.append(self._counts, token_counts)
        self._ids = np.append(self._ids, token_ids)
        self.n_documents += len(token_counts)
        self.n_tokens += len(token_ids)
        while len(self._ids) >= self._batch_size:
            self._write_batch(self._batch_size)

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()
        self._file.close()

    def _write_batch(self, size: int) -> None:
        token_ids = np.pad(
            self._ids[:size], (0, -size % self._length), constant_values=self._pad_id
        )
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, len(token_ids) + 1, self._length)
        )
        n_docs = list_offsets[-1]
        fields = (
            self._doc_ids[:n_docs],
            self._starts[:n_docs] % self._length,
            self._counts[:n_docs],
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(token_ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.repeat([True, False], [size, len(token_ids) - size]), self._length
            ),
            pa.ListArray.from_arrays(
                list_offsets, pa.StructArray.from_arrays(fields, type=self._document)
            ),
        ]
        self._writer.write_batch(
            pa.RecordBatch.from_arrays(columns, schema=self._schema)
        )
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[n_docs:]
        self._starts, self._counts = self._starts[n_docs:] - size, self._counts[n_docs:]


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
