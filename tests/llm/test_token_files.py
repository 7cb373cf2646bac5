"""Round-trip tests checking that token files match the tokenizer's output."""

import zlib
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException

from orderlake.llm.queries import END_ID, tokenized_documents
from orderlake.llm.token_files import Shard, write_token_files
from orderlake.llm.tokenizing import Encoder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_edge_case_documents,
)
from tests.support.frames import create_df, collect_sorted_rows


def read_token_ids(files):
    rows = sorted(files.documents().collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_tokenized_documents_matches_reference_tokenizer(
    spread_spark, sample, tokenizer
):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, END_ID],
            "<u4",
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(tokenized_documents(spread_spark, sample)) == expected


def test_edge_cases_and_text_longer_than_batch_round_trip(
    spread_spark, encoder, tokenizer, tmp_path
):
    long_text = TextGenerator().text(150_000)
    docs_df = make_edge_case_documents(
        spread_spark, long_text, "# is the end id's own character"
    )
    actual = read_token_ids(
        write_token_files(docs_df, str(tmp_path / "with space"), encoder, END_ID)
    )
    assert [doc_id for doc_id, _ in actual] == [0, 1, 2, 3, 3, 4, 4, 5, 6, None]
    assert all(ids[-1] == END_ID for _, ids in actual) and len(actual[7][1]) > 2**19
    assert sorted(tokenizer.decode(ids[:-1]) for _, ids in actual) == sorted(
        row.text or "" for row in docs_df.collect()
    )


def test_sequences_are_fixed_length_masked_and_zero_copy(
    spread_spark, encoder, tmp_path
):
    generator = TextGenerator()
    docs_df = documents(spread_spark, [generator.text(count) for count in range(40)])
    files = write_token_files(
        docs_df, str(tmp_path), encoder, END_ID, sequence_length=16
    )
    sequences = sorted(files.sequences().collect())
    assert [row.sequence for row in sequences] == list(range(len(sequences)))
    assert {(len(row.input_ids), len(row.attention_mask)) for row in sequences} == {
        (16, 16)
    }
    unmasked = [
        token
        for row in sequences
        for token, mask_bit in zip(row.input_ids, row.attention_mask)
        if mask_bit
    ]
    assert unmasked == [token for _, ids in read_token_ids(files) for token in ids]

    *_, last_shard = shards = sorted(files.shards().collect())
    assert len(shards) == 3
    with closing(Shard(last_shard.path)) as shard:
        allocated = pa.total_allocated_bytes()
        ids, mask = shard[len(shard) - 1]
        assert pa.total_allocated_bytes() <= allocated and not ids.flags.owndata
        assert (ids.tolist(), mask.to_pylist()) == (
            sequences[-1].input_ids,
            sequences[-1].attention_mask,
        )
        with pytest.raises(IndexError):
            shard[last_shard.n_sequences]


def test_manifest_excludes_output_of_failed_task_attempts(
    spread_spark, encoder, tokenizer, tmp_path
):
    def encode_on_retry(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return encoder.encode(texts)

    class FailOnceEncoder(Encoder):
        def __reduce__(self):
            executor_stub = SimpleNamespace(
                id_type=self.id_type, encode=encode_on_retry
            )
            return cloudpickle.loads, (cloudpickle.dumps(executor_stub),)

    files = write_token_files(
        documents(spread_spark, list("abcdef")),
        str(tmp_path),
        FailOnceEncoder(),
        END_ID,
    )
    assert read_token_ids(files) == [
        (n, [*tokenizer.encode(text).ids, END_ID]) for n, text in enumerate("abcdef")
    ]
    assert len(list(Path(tmp_path).glob("*.arrow"))) > files.shards().count()


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, encoder, tmp_path
):
    files = write_token_files(
        create_df(spark, DOCUMENTS_SCHEMA, []), str(tmp_path), encoder, END_ID
    )
    assert files.documents().collect() == files.sequences().collect() == []
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_token_files(documents(spark, ["a"]), str(tmp_path), encoder, END_ID)
