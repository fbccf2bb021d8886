"""Identify each document's language with a byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from forgepulse.functions.columns import named_columns
from forgepulse.llm.byte_cnn import WINDOW_BYTES, WINDOWS_PER_BATCH, ByteNetwork
from forgepulse.llm.columns import annotate, text_or_empty
from forgepulse.llm.sampling import bounded_sample
from forgepulse.runtime import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and the language label of each of its classes."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> dict:
        """Return `lang_pred` and `score` for non-null texts."""
        class_scores = self.network.classify(pc.ascii_lower(texts))
        predictions = np.array(self.languages)[class_scores.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, predictions, UNDETERMINED)
        scores = np.where(
            predictions == UNDETERMINED, 0, class_scores.max(axis=1).clip(0, 1)
        )
        return {"lang_pred": predictions, "score": scores}


def train_language_model(
    docs: DataFrame,
    max_documents: int = 16_000,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on byte windows sampled from anywhere in at most `max_documents` (text, lang) rows.

    Rows are sampled by hash and roughly balanced across languages, so the sample is independent of
    row order and partitioning. Rows with a null language or no letters are ignored; if no rows
    remain, the model always predicts `und`.
    """
    text = text_or_empty()
    labelled = docs.filter(col("lang").isNotNull() & text.rlike(LETTER))
    sample_hash = xxhash64("doc_id", text)
    examples = labelled.select(
        *named_columns(lang="string(lang)", text=text.cast("binary"), lot=sample_hash)
    )
    sampled_keys = bounded_sample(
        examples.drop("text"), max_documents, col("lot"), stratum="lang"
    )
    sample = _sample_windows(
        examples, materialize(sampled_keys), 2 * steps * WINDOWS_PER_BATCH
    )

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(max(1, len(languages)), widths, filters, rng)
    if len(languages) > 1:
        windows = pa.array([window.lower() for window in sample["bytes"].to_pylist()])
        network.fit(windows, labels, steps, rng)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text attributed to that language.

    Predictions depend only on the text, so duplicate rows get the same result. A null text, or one
    without letters, is `und` with score 0. Ties go to the language that sorts first. Texts are
    never truncated, empty input returns no rows, and existing output columns are overwritten.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `min_score` for a known language, preserving the input schema.

    If the model was trained on no languages, all rows are kept.
    """
    if model.languages == [UNDETERMINED]:
        return docs
    wrapped = docs.select(*named_columns(row=struct("*"), text="text"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(wrapped, model).filter(is_identified).select("row.*")


def _sample_windows(
    examples: DataFrame, sampled_keys: DataFrame, num_windows: int
) -> pa.Table:
    """Collect about `num_windows` windows, evenly across the sampled texts, sliced on the executors."""
    draws = f"sequence(1, {ceil(num_windows / max(1, sampled_keys.count()))})"
    start = (
        f"pmod(xxhash64(lot, draw), greatest(length(text) - {WINDOW_BYTES} + 1, 1)) + 1"
    )
    windows = f"transform({draws}, draw -> substr(text, {start}, {WINDOW_BYTES}))"
    texts = examples.join(broadcast(sampled_keys), ["lang", "lot"], "semi")
    doc_windows = texts.selectExpr("lang", "lot", f"{windows} AS windows").distinct()
    window_table = doc_windows.selectExpr(
        "lang", "lot", "posexplode(windows) AS (draw, bytes)"
    ).toArrow()
    return window_table.sort_by(
        [(name, "ascending") for name in ("lang", "lot", "draw")]
    )
