"""Estimate password strength by minimum-cost pattern segmentation, based on Wheeler (2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import merge
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

# Common password words in roughly descending frequency, followed by common placeholder words.
COMMON_WORDS = """
    password admin welcome letmein login master dragon monkey iloveyou love hello shadow sunshine
    princess football baseball superman batman trustno freedom whatever ninja hunter computer
    summer winter spring autumn secret root user guest pass test demo default changeme change me
    example sample dummy fake placeholder redacted hidden masked your my the insert enter put here
    key api token access auth private client value string none null nil true false empty todo
    required optional unknown undefined env var config local dev foo bar
""".split()

# The rows of a US keyboard without and with Shift, indented so that columns line up.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, 0), (1, -1)}

LEET_SUBSTITUTIONS = dict(zip("@4310!$57", "aaeioisst"))
CHARACTER_CLASSES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^A-Za-z0-9]": 33}
SEPARATORS = "-_. "

# Per-match penalty, since the attacker must also guess which pattern comes next.
BITS_PER_MATCH = 1.0

# Repeats with a period up to this length are found by regex, longer ones by `_find_long_repeats`.
MAX_SHORT_PERIOD = 16

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
_DATE_PATTERNS = (
    (re.compile(_YEAR), log2(200)),
    (re.compile(f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}"), log2(200 * 366)),
    (re.compile(f"{_DAY_AND_MONTH}[-./]?(?:{_YEAR}|[0-9][0-9])"), log2(200 * 366)),
)
_REPEAT = re.compile(rf"(.{{1,{MAX_SHORT_PERIOD}}}?)\1+", re.DOTALL)


class PatternMatch(NamedTuple):
    """A span of a password that matches a single pattern."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimate guess cost from common patterns and a dictionary of words, most likely first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        unique_words = dict.fromkeys(word.lower() for word in words)
        self._ranks = {word: rank for rank, word in enumerate(unique_words, start=2)}
        self._prefixes = {
            word[:length] for word in unique_words for length in range(1, len(word) + 1)
        }

    def is_phrase(self, value: str) -> bool:
        """Return whether the value splits into only words and separators, as is typical of placeholders."""
        return all(
            segment.pattern in ("word", "separator") for segment in self.split(value)
        )

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty value."""
        return sum(segment.bits + BITS_PER_MATCH for segment in self.split(value))

    def split(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of the value.

        Each segment is a word, date, repeat, keyboard walk, separator or brute-force run.
        """
        classes = CHARACTER_CLASSES.items()
        bits_per_char = log2(
            sum(size for regex, size in classes if re.search(regex, value)) or 1
        )
        matchers = (
            self._words,
            self._repeats,
            _find_dates,
            _find_keyboard_walks,
            _find_separators,
        )
        matches = merge(
            *[matcher(value) for matcher in matchers], key=attrgetter("start")
        )
        # DP state for each prefix: its minimum cost, and the start and pattern of its last segment.
        costs = array("d", [0]) + array("d", [inf]) * len(value)
        starts = array("q", [0]) * len(costs)
        patterns = [""] * len(costs)

        def update_best(pattern: str, start: int, end: int, bits: float) -> None:
            if (cost := costs[start] + bits + BITS_PER_MATCH) < costs[end]:
                costs[end], starts[end], patterns[end] = cost, start, pattern

        match, run_start = next(matches, None), 0
        for pos in range(len(value)):
            while match and match.start == pos:
                update_best(*match)
                match = next(matches, None)
            # Brute-force cost is linear in length, so the best start is either unchanged or `pos`.
            if costs[pos] < costs[run_start] + (pos - run_start) * bits_per_char:
                run_start = pos
            update_best(
                "brute_force", run_start, pos + 1, (pos + 1 - run_start) * bits_per_char
            )

        segments, end = [], len(value)
        while end:
            start = starts[end]
            segments.append(
                PatternMatch(
                    patterns[end],
                    start,
                    end,
                    costs[end] - costs[start] - BITS_PER_MATCH,
                )
            )
            end = start
        return segments[::-1]

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Yield dictionary matches, adding one bit per leet substitution and per capital letter.

        An all-uppercase word counts as a single capital.
        """
        for start in range(len(value)):
            word, substitutions = "", 0
            for end in range(start + 1, len(value) + 1):
                letter = value[end - 1].lower()
                if word + letter not in self._prefixes:
                    letter = LEET_SUBSTITUTIONS.get(letter, letter)
                    substitutions = substitutions + 1
                word += letter
                if word not in self._prefixes:
                    break
                if word in self._ranks:
                    raw_word = value[start:end]
                    capitals = (
                        1 if raw_word.isupper() else sum(map(str.isupper, raw_word))
                    )
                    yield PatternMatch(
                        "word",
                        start,
                        end,
                        log2(self._ranks[word]) + capitals + substitutions,
                    )

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        short_repeats = (
            (*match.span(), len(match[1])) for match in _REPEAT.finditer(value)
        )
        for start, end, period in merge(
            short_repeats, sorted(_find_long_repeats(value))
        ):
            unit_bits = self.bits(value[start : start + period]) - BITS_PER_MATCH
            yield PatternMatch(
                "repeat", start, end, unit_bits + log2((end - start) / period)
            )


def _find_long_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for complete repeats with a period above `MAX_SHORT_PERIOD`.

    A repeating unit 2 to 4 times `width` long must contain an anchor: a substring of length `width`
    that starts at a multiple of `width`. The distance to the anchor's next occurrence gives the
    period. `width` is doubled until it is too large for the value.
    """
    width = MAX_SHORT_PERIOD // 2
    while 4 * width < len(value):
        covered_until = 0
        for pos in range(0, len(value) - 3 * width, width):
            next_pos = pos + 2 * width
            anchor = value[pos : pos + width]
            while (
                pos >= covered_until
                and (next_pos := value.find(anchor, next_pos + 1, pos + 5 * width)) >= 0
            ):
                period = next_pos - pos
                start = pos
                end = next_pos + width
                while start and value[start - 1] == value[start - 1 + period]:
                    start -= 1
                while end < len(value) and value[end] == value[end - period]:
                    end += 1
                if end - start >= 2 * period:
                    covered_until = end - period
                    yield start, end - (end - start) % period, period
                next_pos = max(next_pos, end - width)
        width *= 2


def _find_dates(value: str) -> Iterator[PatternMatch]:
    for digit in re.finditer("[0-3]", value):
        for pattern, bits in _DATE_PATTERNS:
            if match := pattern.match(value, digit.start()):
                yield PatternMatch("date", *match.span(), bits)


def _find_separators(value: str) -> Iterator[PatternMatch]:
    return (
        PatternMatch("separator", pos, pos + 1, 0.0)
        for pos, char in enumerate(value)
        if char in SEPARATORS
    )


def _find_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Yield runs of three or more adjacent keys, scored by starting key, length and number of turns."""
    positions = [_KEY_POSITIONS.get(key, (inf, inf)) for key in value]
    start, turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        (row, column), (next_row, next_column) = positions[end - 2 : end]
        step = (next_row - row, next_column - column)
        if step not in NEIGHBOUR_OFFSETS:
            start, turns, direction = end - 1, 0, None
            continue
        turns = turns + (step != direction)
        direction = step
        if end - start >= 3:
            bits = log2(len(_KEY_POSITIONS) / 2 * (end - start)) + (turns - 1) * log2(
                len(NEIGHBOUR_OFFSETS)
            )
            yield PatternMatch("keyboard_walk", start, end, bits)
