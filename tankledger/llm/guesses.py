"""Estimate password entropy from the minimum-cost segmentation into common patterns (Wheeler, 2016).

Costs are measured in bits (log2 of the number of guesses), so a segmentation's cost is the sum of its segment costs.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Top-ranked dictionary entries: well-known passwords and placeholder words used in documentation.
COMMON_PASSWORD_WORDS = """
    password secret admin test example changeme token key api your my the here pass passwd root user guest default
    demo sample dummy placeholder redacted hidden none null empty true false required optional string value insert
    enter replace change me goes new old access private auth client login welcome letmein master dragon monkey
    iloveyou sunshine princess football baseball shadow superman hunter trustno foo bar baz todo
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the row above.
KEYBOARD = (
    ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./"),
    ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?"),
)
# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Added to each segment to account for the choice of pattern.
SEGMENT_PENALTY_BITS = 1.0
LONGEST_WORD = LONGEST_UNIT = 32

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNLEET_TABLE = _LOWERCASE_TABLE | str.maketrans(LEET_SUBSTITUTIONS)
_KEY_POSITIONS = {
    key: (row, column)
    for rows in KEYBOARD
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = set("".join(KEYBOARD[1]))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_ALPHABETS = [
    set(string.digits),
    set(string.ascii_lowercase),
    set(string.ascii_uppercase),
]
_SYMBOL_ALPHABET_SIZE = 33
_LAZY_REPEAT_PATTERN = re.compile(rf"(.{{1,{LONGEST_UNIT}}}?)\1+", re.DOTALL)
_GREEDY_REPEAT_PATTERN = re.compile(rf"(.{{1,{LONGEST_UNIT}}})\1+", re.DOTALL)
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Maps each date format to its number of possible dates.
_DATE_PATTERNS = {
    re.compile(rf"(?=({_YEAR}))"): 200,
    re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"): 200 * 366,
    re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})))"): 300 * 366,
    re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})))"): 300 * 366,
}


class Segment(NamedTuple):
    """A span of a value matched by a single `pattern`: word, date, repeat, walk or brute."""

    pattern: str
    start: int
    end: int
    bits: float


def total_bits(segments: Sequence[Segment]) -> float:
    """Return the total entropy of a segmentation, including the per-segment penalty."""
    return sum(segment.bits + SEGMENT_PENALTY_BITS for segment in segments)


def _variant_bits(n_changed: int, length: int) -> float:
    """Return the extra entropy when `n_changed` of `length` characters are uppercased, shifted or leet-substituted."""
    return 1 + math.log2(math.comb(length, n_changed)) if n_changed else 0.0


def _brute_force_bits(value: str) -> float:
    """Return the brute-force entropy per character, based on the character classes present in the value."""
    chars = set(value)
    alphabet_size = sum(len(alphabet) for alphabet in _ALPHABETS if chars & alphabet)
    return math.log2(
        alphabet_size + _SYMBOL_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)) or 1
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_dates in _DATE_PATTERNS.items():
        yield from (
            Segment("date", *match.span(1), math.log2(n_dates))
            for match in pattern.finditer(value)
        )


def _adjacent_key_offset(key: str, following: str) -> tuple[int, int] | None:
    if key in _KEY_POSITIONS and following in _KEY_POSITIONS:
        offset = (
            _KEY_POSITIONS[following][0] - _KEY_POSITIONS[key][0],
            _KEY_POSITIONS[following][1] - _KEY_POSITIONS[key][1],
        )
        return offset if offset in _ADJACENT_KEY_OFFSETS else None
    return None


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by start key, length and the direction of each straight part."""
    directions = [*map(_adjacent_key_offset, value, value[1:]), None]
    for start in range(len(value)):
        last, turns = start, 0
        while directions[last] and last - start < LONGEST_WORD:
            turns += last > start and directions[last] != directions[last - 1]
            last += 1
            if (length := last - start + 1) >= 3:
                n_walks = (
                    len(_KEY_POSITIONS)
                    // 2
                    * length
                    * math.comb(length - 2, turns)
                    * len(_ADJACENT_KEY_OFFSETS) ** (turns + 1)
                )
                n_shifted = sum(key in _SHIFTED_KEYS for key in value[start : last + 1])
                yield Segment(
                    "walk",
                    start,
                    last + 1,
                    math.log2(n_walks) + _variant_bits(n_shifted, length),
                )


class EntropyEstimator:
    """Estimates entropy using a ranked dictionary: `COMMON_PASSWORD_WORDS`, followed by `words` in the given order."""

    def __init__(self, words: Sequence[str] = ()):
        ranked_words = dict.fromkeys(
            word.translate(_LOWERCASE_TABLE)
            for word in [*COMMON_PASSWORD_WORDS, *words]
            if len(word) <= LONGEST_WORD
        )
        self._word_bits = {
            word: math.log2(rank) for rank, word in enumerate(ranked_words, 2)
        }
        self._beginnings = {
            word[:length] for word in ranked_words for length in range(1, len(word) + 1)
        }

    def _words(self, value: str) -> Iterator[Segment]:
        lower_value = value.translate(_LOWERCASE_TABLE)
        for variant in dict.fromkeys([lower_value, value.translate(_UNLEET_TABLE)]):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._word_bits:
                        token, lower_token = value[start:end], lower_value[start:end]
                        n_upper, n_leet = (
                            sum(map(str.__ne__, lower_token, other))
                            for other in (token, word)
                        )
                        case_bits = (
                            1.0
                            if token.istitle()
                            else _variant_bits(n_upper, len(word))
                        )
                        bits = (
                            self._word_bits[word]
                            + case_bits
                            + _variant_bits(n_leet, len(word))
                        )
                        yield Segment("word", start, end, bits)
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in [
            *_LAZY_REPEAT_PATTERN.finditer(value),
            *_GREEDY_REPEAT_PATTERN.finditer(value),
        ]:
            unit = match[1]
            n_repeats = len(match[0]) / len(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                total_bits(self.segment(unit)) + math.log2(n_repeats),
            )

    def patterns(self, value: str) -> list[Segment]:
        """Return all dictionary word, date, repeat and keyboard walk matches in the value."""
        return [
            *self._words(value),
            *_match_dates(value),
            *self._repeats(value),
            *_match_keyboard_walks(value),
        ]

    def segment(self, value: str) -> list[Segment]:
        """Find the minimum-entropy segmentation of the value into `patterns` and brute-force spans, in linear time.

        Ties for the last segment go to brute force, then to the pattern listed first.
        """
        matches_by_end = defaultdict(list)
        bits_per_char = _brute_force_bits(value)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        costs, last_segments, brute_start = [0.0], [], 0
        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so only the best start position so far needs tracking.
            if (
                costs[end - 1]
                < costs[brute_start] + (end - 1 - brute_start) * bits_per_char
            ):
                brute_start = end - 1
            brute_segment = Segment(
                "brute", brute_start, end, (end - brute_start) * bits_per_char
            )
            best = min(
                [brute_segment, *matches_by_end.pop(end, ())],
                key=lambda candidate: costs[candidate.start] + candidate.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_PENALTY_BITS)
            last_segments.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]
