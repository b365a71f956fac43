"""Detect PII mentions in a single text: rule-based matches and unclassified candidates."""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import regex


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. A run that fails to match from its first character would
# also fail from any later one, so (*SKIP) skips the whole run to keep the search linear.
RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9]+)+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}

# Matches candidate identifiers of any kind; the name of the matching group is the candidate's
# shape. The ``prose`` group exists only to skip over ordinary text in a single match.
_CANDIDATE = regex.compile(
    r"""(?<![\w.%+-])(?:
        (?P<prose>[A-Za-z][A-Za-z,\x20\n\x80-\U0010FFFF]{0,200}[\x20\n](?![\[(]))
      | (?P<address>[\w.%+-]++ (?:@|\x20?[\[(]at[\])]\x20?)
            [\w-]++ (?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+)
      | (?P<number>[+(]?[0-9]++ (?:[\x20()./-]{1,2}[0-9]++)*+ (?![\w:]\w|\w))
      | (?P<code>\w++ (?:[-:./]{1,2}\w++)*+)
    )""",
    regex.ASCII | regex.VERBOSE,
)

# Prefilter: every mention contains this pattern, while ordinary words and most texts do not.
PII_HINT_PATTERN = regex.compile(r"[0-9@]|[\[(]at[\])]")

_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = regex.compile(r"[\x20()+-]")

MIN_CANDIDATE_LENGTH = 6

# Maximum size of the context window on each side of a mention, in words and in characters.
CONTEXT_WORDS = 3
CONTEXT_CHARACTERS = 80


class ContextPattern(NamedTuple):
    """A context ``phrase`` before or after (``side``) a mention with the given ``shape``."""

    shape: str
    side: str
    phrase: str


class Mention(NamedTuple):
    """A text span with offsets in code points. ``kind`` is None unless a rule matched it."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[ContextPattern]


def normal_form(identifier: str) -> str:
    """Normalize an identifier by removing separators and lowercasing it."""
    return _SEPARATORS.sub("", identifier).lower()


def find_mentions(text: str) -> list[Mention]:
    """Return all validated rule matches, plus the candidates that do not overlap any of them."""
    rule_matches = sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    mentions = [
        _build_mention(
            text, start, end, kind, "address" if kind == "email" else "number"
        )
        for start, end, kind in rule_matches
    ]
    return [*mentions, *_find_candidates(text, mentions)]


def _find_candidates(text: str, rule_mentions: list[Mention]) -> Iterator[Mention]:
    starts = [mention.start for mention in rule_mentions]
    running_max_ends = [0, *accumulate((mention.end for mention in rule_mentions), max)]
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start >= MIN_CANDIDATE_LENGTH and PII_HINT_PATTERN.search(match[0]):
            if running_max_ends[bisect_left(starts, end)] <= start:
                yield _build_mention(text, start, end, None, match.lastgroup)


def _build_mention(
    text: str, start: int, end: int, kind: str | None, shape: str
) -> Mention:
    context_start = max(start - CONTEXT_CHARACTERS, 0)
    context_end = end + CONTEXT_CHARACTERS
    # Skip words that touch the outer edge of the context window, since they may be truncated.
    before = [
        word[0]
        for word in _WORD.finditer(text, context_start, start)
        if word.start() > context_start or not context_start
    ]
    after = [
        word[0]
        for word in _WORD.finditer(text, end, context_end)
        if word.end() < context_end
    ]
    contexts = [
        ("before", before[-n:]) for n in range(1, min(len(before), CONTEXT_WORDS) + 1)
    ]
    contexts += [
        ("after", after[:n]) for n in range(1, min(len(after), CONTEXT_WORDS) + 1)
    ]
    patterns = [
        ContextPattern(shape, side, " ".join(words).encode().lower().decode())
        for side, words in contexts
    ]
    return Mention(start, end, kind, normal_form(text[start:end]), patterns)
