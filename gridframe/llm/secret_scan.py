"""Credential detection using known patterns and sliding-window entropy.

The scan is a single projection of built-in functions, with no shuffle and no Python on executors.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.columns import sort_spans, let, prefix_scan, valid_text


class SecretPattern(NamedTuple):
    """A known secret format: a `pattern` match whose capture `group` is at least `min_chars` long.

    Set `one_word` only if matches never contain a space; it lets the scan skip short words.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    one_word: bool = False


class CharacterClass(NamedTuple):
    """A rule that flags a run of `alphabet` if any sliding `window` reaches `min_bits` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", min_chars=20, one_word=True),
    SecretPattern("hex", "[0-9a-f]{24,}", min_chars=24, one_word=True),
)

# Smallest alphabet first. Each threshold is slightly below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Common high-entropy false positives: words, names and paths, numbers, UUIDs, integrity digests,
# alphabet sequences and placeholders.
ALLOW_LIST = (
    r"^[A-Z]?[a-z/_+-]++$",
    r"^[A-Z/_+-]++$",
    r"^(?:[A-Za-z][a-z]{2,}+|[0-9]{1,4}+(?![0-9])|[/_-])++$",
    r"^[0-9/_+-]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i:abcdefgh|01234567)",
    r"(?i:example|placeholder|changeme|xxxxxx)",
)

_SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string,entropy:double>>"


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (start, end, kind, entropy), for each row of `docs`.

    Offsets are in code points, with exclusive ends. Spans are sorted by start, then by rule order.
    Every match of a pattern in `shapes` is reported with a null entropy. A high-entropy run is
    reported unless it matches a regex in `allow_list` or is contained in another span.

    Null or empty texts have no spans, and texts are never truncated. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    text = F.coalesce(valid_text(), F.lit(""))
    min_lengths = [rule.min_chars for rule in shapes if rule.one_word] + [
        c.window for c in char_classes
    ]

    def find_spans(long_words: Column) -> Column:
        return F.concat(
            F.array().cast(_SPANS_SCHEMA),
            *(_pattern_spans(text, long_words, rule) for rule in shapes),
            *(
                _entropy_spans(text, long_words, char_class, allow_list)
                for char_class in char_classes
            ),
        )

    spans = _drop_nested_spans(
        let(_filter_long_words(text, min(min_lengths, default=1)), find_spans)
    )
    kinds = [rule.kind for rule in (*shapes, *char_classes)]
    return docs.select("doc_id", sort_spans(spans, kinds).alias("spans"))


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of `value`.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its character counts c. Each
    step changes only two counts, so the sum is updated incrementally instead of recomputed. The
    result is null if the value is shorter than the window.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            counts = acc["counts"]
            decrement = F.when(
                leaving >= 0, term_deltas[counts[leaving] - 1]
            ).otherwise(0.0)
            increment = term_deltas[
                counts[entering] - (entering == leaving).cast("int")
            ]
            total = acc["total"] - decrement + increment
            new_counts = F.transform(
                counts,
                lambda n, s: n
                + (s == entering).cast("int")
                - (s == leaving).cast("int"),
            )
            return make_state(
                new_counts, total, F.when(i >= window - 1, F.least(acc["least"], total))
            )

        initial = make_state(
            F.lit([0] * len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, slide_window
        )["least"]

    symbols = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.when(
        F.length(value) >= window,
        math.log2(window) - let(symbols, find_min_sum) / window,
    )


def _filter_long_words(text: Column, min_chars: int) -> Column:
    """Drop words shorter than `min_chars`. This cheap prefilter lets most texts skip later passes."""
    padded = F.concat(F.lit(" "), text)
    return F.array_join(
        F.regexp_extract_all(padded, F.lit(f" [^ ]{{{min_chars},}}"), 0), ""
    )


def _pattern_spans(text: Column, long_words: Column, rule: SecretPattern) -> Column:
    def meets_min_length(value: Column) -> Column:
        return (
            F.length(F.regexp_extract(value, rule.pattern, rule.group))
            >= rule.min_chars
        )

    matches = _find_matches(
        text, long_words if rule.one_word else text, rule.pattern, meets_min_length
    )
    return F.transform(
        matches, lambda match: _make_span(match, rule.kind, F.lit(None).cast("double"))
    )


def _entropy_spans(
    text: Column,
    long_words: Column,
    char_class: CharacterClass,
    allow_list: Sequence[str],
) -> Column:
    kind, alphabet, window, min_bits = char_class

    def is_candidate(value: Column) -> Column:
        return ~value.rlike("|".join(allow_list)) if allow_list else F.lit(True)

    runs = _find_matches(
        text, long_words, f"[{_to_regex_ranges(alphabet)}]{{{window},}}", is_candidate
    )
    spans = F.transform(
        runs,
        lambda run: _make_span(run, kind, peak_entropy(run["value"], alphabet, window)),
    )
    return F.filter(spans, lambda span: span["entropy"] >= min_bits)


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to ranges like `a-f`, which Java matches much faster than character lists."""
    codes = set(map(ord, alphabet))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends)
    )


def _find_matches(
    text: Column,
    prefiltered: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the leftmost non-overlapping matches that satisfy `predicate`, as (value, end).

    Spark does not report match offsets, so they are computed as a prefix sum of match and gap
    lengths. This runs only if `prefiltered`, the part of the text that could contain a match, has
    one that satisfies `predicate`.
    """

    def extract_matches(source: Column) -> Column:
        return F.regexp_extract_all(source, F.lit(pattern), 0)

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.filter(matches, lambda match: predicate(match["value"]))

    has_match = F.exists(extract_matches(prefiltered), predicate)
    return F.when(has_match, let(extract_matches(text), locate_matches)).otherwise(
        F.array()
    )


def _make_span(match: Column, kind: str, entropy: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entropy.alias("entropy"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop entropy spans contained in another span. For identical ranges, keep the first."""

    def add_sort_key(span: Column, i: Column) -> Column:
        sort_key = F.array(span["start"], -span["end"], i)
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda running_max_end: F.filter(
                sorted_spans,
                lambda span, i: span["entropy"].isNull()
                | (span["end"] > F.coalesce(F.get(running_max_end, i - 1), F.lit(0))),
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], drop_contained)
