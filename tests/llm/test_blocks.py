import random
from collections import Counter
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm import arrays, blocks
from forgepulse.llm.blocks import DocumentBlocks, Fingerprints, GlobalCounts
from forgepulse.runtime import materialize
from tests.llm.corpora import documents, prose


@pytest.mark.parametrize(
    ("leaves", "shape"),
    [(1, (1, 1)), (1024, (1024, 1)), (1025, (33, 2)), (12_500_000, (233, 3))],
)
def test_tree_shape_minimizes_depth_and_fan_out(leaves, shape):
    assert blocks.tree_shape(leaves) == shape


@pytest.mark.parametrize("fan_out", [3, 5, blocks.MAX_FAN_OUT])
def test_global_counts_are_exact_and_fan_out_is_bounded(spark, monkeypatch, fan_out):
    def fingerprint_distinct_words(texts):
        words = pa.array(" ".join(texts.to_pylist()).split(), pa.string())
        hashes, first_indices, counts = np.unique(
            arrays.hash_strings(words), return_index=True, return_counts=True
        )
        return words.take(first_indices), Fingerprints(hashes, counts)

    def get_word_levels(docs, responses):
        words, _ = fingerprint_distinct_words(docs["text"])
        return pa.table(
            {
                "word": words,
                "level": GlobalCounts.read(responses).levels.astype(np.int64),
            }
        )

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = [(doc_id, f"everywhere {prose(rng, 20, 'abcd')}") for doc_id in range(400)]
    doc_blocks = DocumentBlocks.of(documents(spark, rows))
    counts_df = materialize(
        doc_blocks.tally(lambda texts: fingerprint_distinct_words(texts)[1])
    )
    assert doc_blocks.num_buckets > 15
    assert (
        max(row["count"] for row in counts_df.groupBy("block").count().collect())
        <= fan_out
    )

    counts = Counter(word for _, text in rows for word in text.split())
    actual = doc_blocks.receive(
        counts_df, get_word_levels, "word string, level bigint"
    ).collect()
    assert set(map(tuple, actual)) == {
        (word, ceil(log2(n))) for word, n in counts.items()
    }
