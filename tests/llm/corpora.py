"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "key row block score kept counts clauses secrets size target copies origin n step lang_pred "
    "matches item digest first component copy_number count _salt".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def prose(rng: random.Random, num_words: int, alphabet: str = "abcdeéfgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return edge-case document rows.

    Covers null, empty, blank, tiny, repetitive and very long texts, duplicate rows, and duplicate
    and null IDs.
    """
    rng = random.Random(99)
    duplicate_text = prose(rng, 60)
    long_text = prose(rng, 30_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "x",
        "Ünï 😀\x00 ẞ x",
        "la " * 3000,
        "z" * 20_000,
        long_text,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(rows)
    rows += [
        (duplicate_id, duplicate_text),
        (duplicate_id, duplicate_text),
        (duplicate_id, prose(rng, 60)),
    ]
    return [*rows, (None, duplicate_text), (None, None)]


def documents(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns to expose column name collisions."""
    extra_columns = {name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def write_corpus(corpus_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under `corpus_dir` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
