import os
import random
import tracemalloc
from pathlib import Path
from shutil import copytree, ignore_patterns
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgepulse.llm import jobs, tokenizing
from forgepulse.llm.pfor import PackedBlocks
from forgepulse.llm.token_files import TokenFiles, TokenShard, write_token_files
from tests.llm.corpora import (
    documents,
    sorted_tuples,
    edge_case_rows,
    prose,
    write_corpus,
)


def tokenizer_file(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=jobs.TOKENIZER, plain_specials=False):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = plain_specials
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = np.append(1000 + np.arange(256) % 8, np.full(256, 7))
    values[[3, 200]] = 1000 + (5 << 3), 2**32 - 1
    packed = PackedBlocks.of(values)
    assert packed.minimums.tolist() == [1000, 7]
    assert packed.plane_starts.tolist() == [0, 3, 3]
    assert packed.exception_starts.tolist() == [0, 2, 2]
    assert packed.exception_places.tolist() == [3, 200]
    assert packed.exception_bits[0] == 5
    assert np.array_equal(packed.values(0, 512), values)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 1100),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_shard_serialization_round_trips_any_slice(count, bits, percentile, data):
    rng = np.random.default_rng(count)
    values = rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    doc_ids = np.array([-(2**63), 0, 2**63 - 1])
    offsets = np.array([0, start, stop, count])
    original = TokenShard(3, 4, doc_ids, offsets, PackedBlocks.of(values, percentile))
    restored = TokenShard.from_bytes(original.to_bytes())
    assert restored.doc_ids.tolist() == doc_ids.tolist()
    assert np.array_equal(restored.ids(0, 3), values)
    assert np.array_equal(restored.ids(1, 2), values[start:stop])


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [(jobs.TOKENIZER, False), (jobs.TOKENIZER, True), ("word_bpe_49k.json", False)],
)
def test_piecewise_encoding_matches_full_text_encoding(
    monkeypatch, name, plain_specials
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    rng = random.Random(2)
    parts = [*"  \n\n\t\r\x0b\x1c\x00\x85\xa0 　́''.,!-_19²×éßяΩ中😀"]
    parts += "s t re ll the ing A <|endoftext|> <|endoftext |>".split()
    encoder = tokenizing.TextEncoder(
        Path(tokenizer_file(name)).read_text(), plain_specials
    )
    for count in (3000, 1, 0, 3000):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)
        ] + [""]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(texts, name, plain_specials)


def test_encoding_full_shard_has_bounded_peak_memory():
    encoder = tokenizing.TextEncoder(Path(tokenizer_file()).read_text())
    rng = random.Random(5)
    distinct_texts = [prose(rng, 300) for _ in range(45)]
    texts = pa.array([text for text in distinct_texts for _ in range(100)])
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * texts.nbytes
    expected = [
        np.array(text_ids)
        for text_ids in reference_token_ids(distinct_texts)
        for _ in range(100)
    ]
    assert np.array_equal(ids, np.concatenate(expected))
    assert np.diff(offsets).tolist() == list(map(len, expected))


def test_edge_case_rows_round_trip_in_order_with_and_without_spark(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, 50)) for doc_id in rng.sample(range(-200, 200), 400)
    ] + edge_case_rows()
    docs_df = documents(spark, rows)
    files = write_token_files(
        docs_df, str(tmp_path), tokenizer_file(), 9, shard_text_bytes=5000
    )
    loaded_rows = files.with_starts(files.documents()).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    expected = [
        (row[0], [*ids, 9])
        for row, ids in zip(rows, reference_token_ids(x for _, x in rows))
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in loaded_rows] == [*non_null_ids, None, None]
    assert [row.start for row in loaded_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in loaded_rows])[:-1],
    ]

    manifest = pq.read_table(tmp_path / "manifest").sort_by("first_token").to_pylist()
    assert len(manifest) > 10
    stream = b""
    for entry in manifest:
        shard = TokenShard.from_bytes(
            np.memmap(tmp_path / "shards" / entry["shard"], mode="r")
        )
        stream += shard.ids(0, entry["n_documents"]).tobytes()
    assert stream == b"".join(row.ids for row in loaded_rows)


def write_small_shards(spark, output_dir):
    rng = random.Random(4)
    rows = [
        (doc_id, prose(rng, 50))
        for doc_id in [*range(-40, 60, 2), *[8] * 12, *[None] * 12]
    ]
    docs_df = documents(spark, rows)
    return write_token_files(
        docs_df, str(output_dir), tokenizer_file(), 9, shard_text_bytes=1000
    )


def test_doc_id_range_query_reads_only_matching_shards(spark, tmp_path):
    files = write_small_shards(spark, tmp_path)
    rows_with_id = files.documents().filter("doc_id IS NOT NULL").collect()
    for first_id, last_id in [
        (8, 8),
        (-7, 20),
        (9, 9),
        (70, 90),
        (4, 2),
        (-(2**63), 2**63 - 1),
    ]:
        expected = [row for row in rows_with_id if first_id <= row.doc_id <= last_id]
        assert sorted(files.between(first_id, last_id).collect()) == sorted(expected)
    scanned_shards = {Path(path).name for path in files.between(8, 8).inputFiles()}
    assert len(scanned_shards) > 1 and scanned_shards == {
        row.shard for row in rows_with_id if row.doc_id == 8
    }


def test_reports_missing_corrupt_and_unlisted_shards_in_copy(spark, tmp_path):
    assert write_small_shards(spark, tmp_path / "sound").problems().collect() == []
    missing, bit_flipped, truncated = sorted(
        x.name for x in (tmp_path / "sound/shards").glob("part-*")
    )[:3]
    copy_dir = copytree(
        tmp_path / "sound", tmp_path / "copy", ignore=ignore_patterns("*.crc", missing)
    )
    # Simulate corruption in the copied shards.
    shards_dir = copy_dir / "shards"
    content = (shards_dir / bit_flipped).read_bytes()
    (shards_dir / bit_flipped).write_bytes(
        content[:-20] + bytes([content[-20] ^ 1]) + content[-19:]
    )
    os.truncate(shards_dir / truncated, 50)
    (shards_dir / "stray").write_bytes(content)
    actual = dict(TokenFiles(spark, str(copy_dir)).problems().collect())
    assert actual == {
        missing: "missing",
        bit_flipped: "damaged",
        truncated: "damaged",
        "stray": "unlisted",
    }


def test_job_matches_reference_tokenizer(spark, data_root):
    table = pq.read_table(data_root / "sf0.01/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(), reference_token_ids(table["text"].to_pylist())
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(jobs.token_export(spark, str(data_root / "sf0.01")).collect())
        == expected
    )


def test_job_handles_empty_table_and_rejects_existing_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=documents(spark, []))
    assert jobs.token_export(spark, data_dir, data_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        jobs.token_export(spark, data_dir, data_dir)
