"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forgepulse.functions.columns import let, named_columns
from forgepulse.llm.columns import WORD, text_or_empty


class Rule(NamedTuple):
    """A document passes if `low <= measure <= high`. A missing bound always holds."""

    measure: str
    low: float | None = None
    high: float | None = None


# Each ratio as the counts in its numerator and denominator. Rules may name counts or ratios.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=3, high=10),
    Rule("symbol_ratio", high=0.1),
    Rule("capital_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.05),
    Rule("dup_line_ratio", high=0.4),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)

# The commonest function words of English, German, French and Spanish, a line for each.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que pour est dans qui par au sur pas avec
    el y los se las del por con no una su para al es lo
""".split()

# The verdicts under the default rules, in DuckDB's SQL.
QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD}') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '{WORD}')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS gram
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE gram IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len([w FOR w IN words IF lower(w) IN {tuple(STOP_WORDS)}]) AS n_stop_words,
           len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[-*•]')]) AS n_bullet_lines,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_symbols <= n_words AND 10 * n_capitals <= 3 * word_chars
           AND 20 * n_stop_words >= n_words AND 10 * n_dup_lines <= 4 * n_lines
           AND 10 * n_bullet_lines <= 9 * n_lines AND 10 * n_ellipsis_lines <= 3 * n_lines AS kept
FROM counts
"""


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the struct of `counts`, the measures of the `failed_rules`, and whether a row is `kept`.

    Every row is judged alone and on its whole text, so repeated rows get equal verdicts. A null
    text has no words. A ratio over zero counts as 0, and a measure that equals a bound passes. An
    empty table stays empty, and columns named like an output are replaced.
    """

    def verdict(counts: Column) -> Column:
        names = [when(~_passes_rule(rule, counts), rule.measure) for rule in rules]
        failed = array_compact(array(*names).cast("array<string>"))
        return struct(
            *named_columns(counts=counts, failed_rules=failed, kept=size(failed) == 0)
        )

    judged = let(_compute_counts(text_or_empty(), stop_words), verdict)
    return docs.drop("counts", "failed_rules", "kept").select(
        "*", inline(array(judged))
    )


def _passes_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = coalesce(try_divide(counts[numerator], counts[denominator]), lit(0))
    else:
        value = counts[rule.measure]
    low = float("-inf") if rule.low is None else rule.low
    return value.between(low, float("inf") if rule.high is None else rule.high)


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matching(lines: Column, pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(lines, r"^[ \t]*[-*•]"),
            "n_ellipsis_lines": count_matching(lines, r"(\.\.\.|…)[ \t\r]*\z"),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(*named_columns(words=words, lines=lines)),
        lambda x: counts(x.words, x.lines),
    )


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice.

    Sorting brings equal windows together. Numbers sort much faster than text, so windows are first
    sorted by a hash, and only those that share one are compared as text.
    """

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(*named_columns(text=concat_ws(" ", *window(start)), start=start))

    by_hash = transform(sequence(lit(0), size(words) - 3), hashed)
    suspects = transform(
        _filter_duplicates(by_hash, lambda entry: shiftright(entry, 32)), spelled
    )
    repeats = _filter_duplicates(suspects, lambda entry: entry.text)
    places = flatten(
        transform(repeats, lambda x: array(x.start, x.start + 1, x.start + 2))
    )
    return when(size(words) > 3, size(array_distinct(places))).otherwise(0)


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose `key`, by which they sort, occurs more than once."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            return key(entry).isin(
                key(get(ordered, rank - 1)), key(get(ordered, rank + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), among)
