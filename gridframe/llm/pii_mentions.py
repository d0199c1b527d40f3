"""Extract seed and candidate PII mentions from a single text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex

_CONTEXT_CHARS = 64
_NOT_DIGIT = regex.compile(r"[^0-9]")
_NUMBER = regex.compile(r"[0-9]+")

# Six or more digits in groups, or a word of six or more characters with a digit, `@`, `_` or `[`.
_CANDIDATE = regex.compile(
    r"(?<![\w@\[\].:%+-])(?:"
    r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}(?![\w@\[])"
    r"|(?=[^\W\d_]*+(?:[.:%+\]-][^\W\d_]*+)*+[0-9@_\[])\w[\w@\[\].:%+-]{4,}\w)"
)
# Texts without any of these characters cannot contain a candidate or a `PII_KINDS` seed.
PREFILTER_PATTERN = r"[0-9@_\[]"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Matches of `seed` that pass `is_valid` are accepted with full confidence. `form` is a looser
    pattern that a candidate must match before it can be classified as this kind by its context.
    """

    name: str
    seed: regex.Pattern
    is_valid: Callable[[str], bool]
    form: regex.Pattern


class Mention(NamedTuple):
    """A seed with one kind or a candidate with possible `kinds`, plus its context `patterns`."""

    start: int
    end: int
    value: str
    is_seed: bool
    kinds: list[str]
    patterns: list[str]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", value)) <= 15


# `(*SKIP)` avoids rescanning a run that cannot start a match, so long runs take linear time.
PII_KINDS = (
    PiiKind(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
        regex.compile(r"(?=.*\p{L})[^ ]*[@\[_.][^ ]*"),
    ),
    PiiKind(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        _is_ip_address,
        regex.compile(r"[0-9A-Fa-f]++(?:[\[\].:-]++[0-9A-Fa-f]++){2,}+"),
    ),
    PiiKind(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
        regex.compile(r"(?:[ .-]?[0-9Xx]){12,19}"),
    ),
    PiiKind(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        regex.compile(r"(?:[ ().+-]{0,2}[0-9]){6,15}"),
    ),
)


def find_mentions(text: str, kinds: Sequence[PiiKind] = PII_KINDS) -> Iterator[Mention]:
    """Yield each kind's valid leftmost seed matches, then candidates that do not overlap a seed."""
    seed_mask = bytearray(len(text))
    for kind in kinds:
        for match in kind.seed.finditer(text):
            if kind.is_valid(match[0]):
                seed_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield Mention(
                    *match.span(),
                    match[0],
                    True,
                    [kind.name],
                    _context_patterns(text, match),
                )
    for match in _CANDIDATE.finditer(text):
        if seed_mask.find(1, *match.span()) < 0:
            possible_kinds = [
                kind.name for kind in kinds if kind.form.fullmatch(match[0])
            ]
            yield Mention(
                *match.span(),
                match[0],
                False,
                possible_kinds,
                _context_patterns(text, match),
            )


def _context_patterns(text: str, match: regex.Match) -> list[str]:
    """Build context patterns such as `call me _` or `_ for help`, with numbers normalized to 0."""

    def tokenize(start: int, end: int) -> list[str]:
        return _NUMBER.sub("0", text[max(start, 0) : end].lower()).split()

    before = tokenize(match.start() - _CONTEXT_CHARS, match.start())
    after = tokenize(match.end(), match.end() + _CONTEXT_CHARS)
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
