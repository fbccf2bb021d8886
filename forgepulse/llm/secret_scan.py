"""Detect and redact credentials in text.

Three fixed formats are always reported. Any other value in a credential context is reported if its
estimated guess cost is high, which distinguishes real passwords from placeholders and prose. The
estimator's dictionary is ranked by word frequency in the corpus itself.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8, struct

from forgepulse.functions.columns import named_columns
from forgepulse.llm import arrays
from forgepulse.llm.columns import annotate, text_or_empty
from forgepulse.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from forgepulse.runtime import materialize

# Fixed formats by kind: a regex whose last group captures the secret, and that group's minimum length.
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
GENERIC_SECRET_KIND = "credential"

_CREDENTIAL_NAME = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|[_-](?:key|pass)|apikey)"
_CREDENTIAL_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]*[^\s"'<>.,;)]))"""
_WORD_WITH_DIGIT = r"""([^\s"'0-9]*[0-9](?:[^\s"']*[^\s"'.,;])?)"""

# Credential contexts: an assignment, a command-line option, a header, a URL, and a sentence.
CONTEXT_PATTERNS = (
    rf"""{_CREDENTIAL_NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_CREDENTIAL_VALUE}""",
    rf"--(?:password|passwd|token|secret|api-key) +{_CREDENTIAL_VALUE}",
    r"(?:Bearer|Authorization: Basic) +([A-Za-z0-9+/_.~=-]{16,})",
    r"://[^\s/:@]+:([^\s/@]+)@",
    rf"""(?i:password|passphrase|passcode) (?:is|was):? +["']?{_WORD_WITH_DIGIT}""",
)

# Values that only reference a secret: a variable, a template placeholder or a function call.
_VARIABLE_REFERENCE = re.compile(r"\$[A-Z_]+\Z|\$?\{|%\(|[A-Za-z_.]+[(\[]\Z")

# Prefixes of `_key` that indicate a table or map key rather than a credential.
_NON_SECRET_KEY_PREFIX = re.compile(
    r"(?i)(?:sort|primary|foreign|partition|cache|row|index|unique|lookup)\Z"
)

# Values that are just the first word of a sentence: pronounceable and followed by more words.
_PROSE = re.compile(r"(?:[b-df-hj-np-tv-xz]{0,3}[aeiouy]++)++[a-z]{0,3} [a-z]++ [a-z]")

_ANY_SECRET_PATTERN = "|".join(
    [*(pattern for pattern, _ in SECRET_FORMATS.values()), *CONTEXT_PATTERNS]
)

_DICTIONARY_WORD = "^[a-z]{2,24}$"
_SURROUNDING_PUNCTUATION = ".,;:!?()\"'"


class Secret(NamedTuple):
    """A detected span in code points, end exclusive. `guess_bits` is None for fixed formats.

    The value to redact begins at `start`, and the full match at `match_start`. They differ only for
    the `assign` kind, whose match begins with the name being assigned.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects fixed-format secrets, plus credential values that `guesser` scores at least `min_bits`."""

    min_bits: float = 28.0
    guesser: GuessCostEstimator = field(default_factory=GuessCostEstimator)

    def find(self, text: str) -> list[Secret]:
        """Return the secrets in `text`, sorted by start and then by kind in `SECRET_FORMATS` order."""
        secrets = [
            Secret(kind, *match.span(1), None, match.start())
            for kind, (pattern, min_length) in SECRET_FORMATS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        matched_spans = {(secret.start, secret.end) for secret in secrets}
        for start, end in sorted(set(_find_context_values(text)) - matched_spans):
            value = text[start:end]
            bits = self.guesser.bits(value)
            if bits >= self.min_bits and not self.guesser.is_phrase(value):
                secrets.append(Secret(GENERIC_SECRET_KIND, start, end, bits, start))
        return sorted(secrets, key=lambda secret: secret.start)

    def find_in_batch(self, texts: pa.Array) -> dict:
        """Return `secrets` for each text. A combined regex prefilter skips texts with no match."""
        secrets = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY_SECRET_PATTERN)):
            secrets[row] = self.find(texts[row].as_py())
        return {"secrets": secrets}


def build_scanner(docs: DataFrame, min_frequency: float = 2.0**-17) -> SecretScanner:
    """Build a scanner whose dictionary also includes the corpus's frequent words.

    Words need a relative frequency of at least `min_frequency`, so at most 1 / `min_frequency` are
    added. Words in credential contexts are not counted, so a frequently copied password never
    enters the dictionary.
    """
    texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
    counts = texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word")
    counts = materialize(counts.agg(*named_columns(n="sum(n)")))
    frequent_df = counts.filter(
        col("n") >= min_frequency * counts.select(F.sum("n")).scalar()
    )
    ranked = frequent_df.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return SecretScanner(
        guesser=GuessCostEstimator([*COMMON_WORDS, *ranked["word"].to_pylist()])
    )


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a `secrets` column: an array of `Secret` structs, ordered by start and then kind.

    Each text is scanned independently and in full, so duplicate rows get identical spans. Null text
    has no secrets. Spans of different kinds may overlap. Empty input returns no rows, and an
    existing `secrets` column is replaced. `scanner` defaults to `build_scanner(docs)`.
    """
    fields = "kind: string, start: bigint, end: bigint, guess_bits: double, match_start: bigint"
    schema = f"secrets array<struct<{fields}>>"
    return annotate(docs, (scanner or build_scanner(docs)).find_in_batch, schema)


def redact_secrets(
    docs: DataFrame, mask: str = "<SECRET>", scanner: SecretScanner | None = None
) -> DataFrame:
    """Replace each run of overlapping secrets with one `mask`, preserving all rows and columns.

    Null text and text without secrets are unchanged. Any other text is copied only once, regardless
    of how many secrets it contains.
    """
    scanner = scanner or build_scanner(docs)

    def mask_batch(texts: pa.Array) -> dict:
        pairs = zip(texts, scanner.find_in_batch(texts)["secrets"])
        masked = [
            _mask_secrets(text.as_py(), secrets, mask) if secrets else None
            for text, secrets in pairs
        ]
        return {"masked": masked}

    nested_df = docs.select(*named_columns(row=struct("*"), text="text"))
    row = col("row").withField("text", coalesce("masked", "text")).alias("row")
    return annotate(nested_df, mask_batch, "masked string").select(row).select("row.*")


def _find_context_values(text: str) -> Iterator[tuple[int, int]]:
    for pattern in CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            pos, (start, end) = match.start(), match.span(match.lastindex)
            is_data_key = match[0][
                1:4
            ].lower() == "key" and _NON_SECRET_KEY_PREFIX.search(text, pos - 9, pos)
            if not (
                is_data_key
                or _VARIABLE_REFERENCE.match(text[start:end])
                or _starts_sentence(text, start)
            ):
                yield start, end


def _starts_sentence(text: str, start: int) -> bool:
    return text[start - 2 : start] == ": " and bool(_PROSE.match(text, start))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in batches:
        for chunk in arrays.iter_chunk_slices(texts, 8 * arrays.CHUNK_BYTES):
            scrubbed = pc.replace_substring_regex(
                texts[chunk], _ANY_SECRET_PATTERN, " "
            )
            codes, words, _ = arrays.tokenize_lowercase(scrubbed)
            words, n = pc.ascii_trim(words, _SURROUNDING_PUNCTUATION), np.bincount(
                codes, minlength=len(words)
            )
            word_counts = pa.record_batch({"word": words, "n": n})
            yield word_counts.filter(pc.match_substring_regex(words, _DICTIONARY_WORD))


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    segments, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            segments.append(text[cursor : secret.start])
        cursor = max(cursor, secret.end)
    return mask.join([*segments, text[cursor:]])
