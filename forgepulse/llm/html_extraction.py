"""Extract a page's main text by labelling its leaf blocks with a conditional random field."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf, xxhash64

from forgepulse.llm.block_features import block_features
from forgepulse.llm.columns import annotate
from forgepulse.llm.crf import ChainCRF
from forgepulse.llm.dom_blocks import parse_leaf_blocks
from forgepulse.llm.sampling import bounded_sample
from forgepulse.llm.starter_pages import generate_starter_pages

# Training weight of a caller-labelled page relative to a built-in page.
LABELLED_PAGE_WEIGHT = 10


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Add a `text` column with the main-content blocks of `html`, in page order, one per line.

    Each page is processed independently and in full, so duplicate rows produce identical text. A
    null page, or one without main content, yields an empty string. Markup may be malformed,
    truncated or nested to any depth. Blocks with tied label scores are excluded. Empty input yields
    empty output, and an existing `text` column is overwritten.
    """

    def extract_batch(html: pa.Array) -> dict:
        return {"text": [main_text(page, model) for page in html.to_pylist()]}

    return annotate(pages, extract_batch, "text string", column="html")


def main_text(html: str, model: ChainCRF) -> str:
    """Extract the main text from a single page."""
    blocks = parse_leaf_blocks(html)
    labels = model.decode(block_features(blocks))
    return "\n".join([block.text for block, is_main in zip(blocks, labels) if is_main])


def train_extractor(
    pages: DataFrame | None = None, max_pages: int = 200, num_starters: int = 1500
) -> ChainCRF:
    """Train on built-in labelled pages plus up to `max_pages` hash-sampled (html, main_text) rows.

    A block is labelled as main content if it equals a line of `main_text`. Pages of any length are
    used, and rows with a null in either column are skipped. Only features and labels are collected
    to the driver.
    """
    examples = [labelled_blocks(*page) for page in generate_starter_pages(num_starters)]
    if pages is not None:
        examples += _sample_examples(pages, max_pages) * LABELLED_PAGE_WEIGHT
    return ChainCRF.fit(examples)


def labelled_blocks(html: str, known_text: str) -> tuple[list[list[str]], list[bool]]:
    """Return each block's features and label. The label is true if the block is a line of `known_text`."""
    blocks = parse_leaf_blocks(html)
    main_lines = set(known_text.split("\n"))
    return block_features(blocks), [block.text in main_lines for block in blocks]


def _sample_examples(pages: DataFrame, max_pages: int) -> list[tuple]:
    schema = "features array<array<string>>, labels array<boolean>"
    label_udf = udf(labelled_blocks, schema, useArrow=False)
    labelled_pages = pages.select("html", "main_text").dropna()
    sample = bounded_sample(labelled_pages, max_pages, xxhash64("html"))
    examples = sample.select(label_udf("html", "main_text")).collect()
    return [tuple(example) for (example,) in examples if example.labels]
