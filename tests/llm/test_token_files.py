import zlib
from contextlib import closing
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lakelayers.llm.arrays import lengths_to_offsets
from lakelayers.llm.bpe_coding import resolve_tokenizer_uri
from lakelayers.llm.queries import token_file_index
from lakelayers.llm.token_files import read_token_files, write_token_files
from lakelayers.llm.token_shard import ShardWriter, TokenShard
from tests.helpers import settings, table
from tests.llm.texts import ODD_TEXTS, index_by_id, documents, sample_rows


@pytest.mark.parametrize("sizes", [[5, 2_500_000, 1, 700], [1 << 20, 1024], [3]])
def test_shard_reads_sequences_zero_copy_and_round_trips_documents(tmp_path, sizes):
    ids = (np.arange(sum(sizes)) % 60_001).astype(np.uint16)
    path = f"{tmp_path}/a b%20/shard.arrow"
    with closing(ShardWriter(f"file:{path}", 1024, ids.dtype, 9)) as writer:
        writer.add(pa.array(range(len(sizes))), ids, lengths_to_offsets(sizes))

    shard = TokenShard(path)
    allocated_bytes = pa.total_allocated_bytes()
    sequences = list(shard)
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert {len(row) for row, _ in sequences} == {1024} and not any(
        row.flags.owndata for row, _ in sequences
    )
    flat_ids, mask = (np.concatenate(part) for part in zip(*sequences))
    assert (
        (flat_ids[mask] == ids).all()
        and (flat_ids[~mask] == 9).all()
        and (~mask).sum() < 1024
    )

    doc_ids, actual_ids, offsets = zip(*shard.documents())
    assert pa.concat_arrays(doc_ids).to_pylist() == list(range(len(sizes)))
    assert (
        np.concatenate(list(map(np.diff, offsets))).tolist() == sizes
        and (np.concatenate(actual_ids) == ids).all()
    )


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, name, end_id
):
    rows = [
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *enumerate(ODD_TEXTS),
        (99, "# <|endoftext|>#"),
        (None, "last"),
    ]
    docs = table(
        spark,
        "doc_id bigint, text string, start string",
        *((*row, "old") for row in reversed(rows)),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs,
            str(tmp_path),
            resolve_tokenizer_uri(name),
            end_id=end_id,
            sequence_length=16,
        )
    assert manifest.count() > 1
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "shard-000000-unfinished.arrow").write_bytes(b"ARROW1")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_uri(name).removeprefix("file:"))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    actual_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in actual_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected_ids))
    )


@pytest.mark.parametrize(
    "doc_id, text",
    [("NULL", "string(id)"), ("7", "repeat('x', 40) || id"), ("7", "'copy'")],
)
def test_duplicate_or_null_ids_do_not_skew_shards(spark, tmp_path, doc_id, text):
    docs = spark.range(0, 2000, numPartitions=4).selectExpr(
        f"bigint({doc_id}) AS doc_id", f"{text} AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        doc_counts = index_by_id(
            write_token_files(docs, str(tmp_path), resolve_tokenizer_uri(), end_id=2),
            "n_docs",
        ).values()
    assert sum(doc_counts) == 2000 and max(doc_counts) < 700


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), resolve_tokenizer_uri(), end_id=2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), resolve_tokenizer_uri(), end_id=2
        )
    assert not list(tmp_path.glob("*.arrow"))


def test_sample_offsets_and_checksums_match_library_tokenizer(
    spark, sample_data, library_tokenizer
):
    expected, start = {}, 0
    for row in sample_rows(sample_data, "documents"):
        ids = np.array([*library_tokenizer.encode(row["text"] or "").ids, 2], "<u4")
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        index_by_id(
            token_file_index(spark, sample_data), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
