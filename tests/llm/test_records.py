import io
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from landloom.llm import packing, queries, records
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    documents,
    encode_texts,
    generate_text,
)
from tests.support import assert_same_rows, frame

SEQUENCES_SCHEMA = "sequence_id long, ids binary"
ROWS = [
    (-3, "before zero"),
    *enumerate(EDGE_CASE_TEXTS),
    (40, "a"),
    (40, "b"),
    (40, "b"),
]
ROWS += [(2**40 + seed, generate_text(seed % 2, 70_000)) for seed in range(12)]


def expected_records(rows):
    start = 0
    for (doc_id, _), encoding in zip(
        rows, encode_texts(BYTE_BPE, [text for _, text in rows])
    ):
        yield doc_id, start, np.array([*encoding.ids, 0], "<u4").tobytes()
        start += len(encoding.ids) + 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space é"
    df = documents(spark, [*ROWS[::-1], (None, "no id")])
    records.write_records(df, str(path), BYTE_BPE, file_bytes=1000)
    return path


def test_read_ignores_orphan_files_from_failed_attempts(spark, folder):
    (folder / "records" / "00000000-00000-lost.rec").write_bytes(
        b"made-up half of a record"
    )
    assert_same_rows(records.read_records(spark, str(folder)), expected_records(ROWS))


def test_index_points_to_records_in_ascending_order(spark, folder):
    index = records.read_index(spark, str(folder)).orderBy("file", "offset").collect()
    assert [row.doc_id for row in index] == [doc_id for doc_id, _ in ROWS]
    assert any("-00001-" in row.file for row in index)
    for row in index:
        record = (folder / "records" / row.file).read_bytes()[row.offset :][
            : row.n_bytes
        ]
        length, _, doc_id, token_width = struct.unpack_from("<QIqB", record)
        assert (doc_id, length, len(record)) == (
            row.doc_id,
            9 + token_width * row.n_tokens,
            length + 16,
        )


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, folder):
    first, same_seed, other_seed = (
        records.read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    stored = records.read_records(spark, str(folder)).collect()
    assert sorted(row[::2] for row in first) == sorted(row[::2] for row in stored)
    assert (
        [row[0] for row in first]
        == [row[0] for row in same_seed]
        != [row[0] for row in other_seed]
    )


def test_packed_sequences_round_trip(spark, tmp_path):
    chunks = packing.chunk_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), BYTE_BPE, 64
    )
    packed_df = packing.assemble_sequences(packing.pack(chunks, 64)).select(
        "sequence_id", "ids"
    )
    wide_ids = struct.pack("<2I", 70_000, 1)
    edge_cases_df = frame(
        spark,
        SEQUENCES_SCHEMA,
        [(-2, None), (-1, wide_ids), (-1, wide_ids), (None, wide_ids)],
    )
    records.write_sequences(packed_df.union(edge_cases_df), f"{tmp_path}/out")
    actual_df = records.read_shuffled(spark, f"{tmp_path}/out", 0).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        actual_df, [*packed_df.collect(), (-2, b""), (-1, wide_ids), (-1, wide_ids)]
    )


def test_rejects_sequence_with_partial_token(spark, tmp_path):
    with pytest.raises(Exception, match="four bytes"):
        records.write_sequences(
            frame(spark, SEQUENCES_SCHEMA, [(1, b"12345")]), f"{tmp_path}/out"
        )


def test_detects_corruption_or_truncation_at_every_byte():
    record = records.frame_record(7, np.array([1, 70_000, 0]))
    assert records.read_record(io.BytesIO(record), "file")[1].tolist() == [1, 70_000, 0]
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping one bit.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError, match="checksum"):
                records.read_record(io.BytesIO(corrupted), "file")


def test_read_fails_on_truncated_file(spark, tmp_path):
    records.write_records(
        documents(spark, [(1, "some text")]), f"{tmp_path}/out", BYTE_BPE
    )
    next(tmp_path.glob("out/records/*.rec")).write_bytes(b"")
    with pytest.raises(PythonException, match="cut off"):
        records.read_records(spark, f"{tmp_path}/out").collect()


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    records.write_records(documents(spark, []), f"{tmp_path}/out", BYTE_BPE)
    assert records.read_records(spark, f"{tmp_path}/out").count() == 0
    assert records.read_shuffled(spark, f"{tmp_path}/out", 0).count() == 0
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, []), f"{tmp_path}/out", BYTE_BPE)


def test_query_round_trips_sample_data(spark, data_dir, sample_texts):
    expected = expected_records(sorted(sample_texts.items()))
    digests = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected
    ]
    assert_same_rows(queries.token_records(spark, data_dir), digests)
