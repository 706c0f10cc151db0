"""Detect credentials in text with regex and entropy rules, using only built-in Spark functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    char,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.frames import bind, running_sums

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, entropy: double>>"


@dataclass(frozen=True)
class PatternRule:
    """Rule that flags matches of `pattern` whose capture `group` has at least `min_length` characters.

    The group must end where the match ends. The span covers that group, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class EntropyRule:
    """Rule that flags high-entropy runs of an ASCII `character_class`.

    A run matches if any `window` consecutive characters have an entropy of at least `min_bits` per character.
    Set `max_length` to leave longer runs to a rule with a wider window.
    """

    kind: str
    character_class: str
    window: int
    min_bits: float
    max_length: int | None = None

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 127:
            raise ValueError("a window holds from 2 to 127 characters")


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)
# The mean entropy of a random window is about 3.4, 4.2, 4.0, 3.8 and 3.8 bits per character, respectively.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "[0-9A-Fa-f]", 20, 3.0),
    EntropyRule("entropy_base64", "[A-Za-z0-9+/_-]", 24, 4.0),
    EntropyRule("entropy_base64", "[A-Za-z0-9+/_-]", 20, 3.7, max_length=23),
    EntropyRule("entropy_lower", "[a-z0-9]", 20, 3.4),
    EntropyRule("entropy_upper", "[A-Z0-9]", 20, 3.4),
)
# Known false positives of the entropy rules.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|redacted",  # placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^[0-9/_-]+$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",  # words, names and paths
    r"^[A-Z_]+$",  # constants
)

# Sums of count * log2(count) use fixed-point integers to avoid floating-point drift as the window slides.
_FIXED_POINT_SCALE = 2**32
_ASCII_SIZE = 128


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of an ASCII string.

    A window's entropy is log2(window) - sum(count * log2(count)) / window. Each step changes only two counts, so the
    sum is updated incrementally. Counts are stored as the characters of a string, which `overlay` updates cheaply.
    `candidate` must be at least `window` characters long.
    """
    terms = array(
        *(
            lit(round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)).cast("long")
            for count in range(window + 1)
        )
    )

    def update_count(state: Column, character: Column, delta: int) -> Column:
        position = F.ascii(character) + 1
        return bind(
            F.ascii(substring(state.counts, position, 1)),
            lambda count: struct(
                overlay(state.counts, char(count + delta), position).alias("counts"),
                (state.total - terms[count] + terms[count + delta]).alias("total"),
                state.least.alias("least"),
            ),
        )

    def find_min_total(characters: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            trimmed = when(i < window, state).otherwise(
                update_count(state, get(characters, i - window), -1)
            )
            advanced = bind(trimmed, lambda acc: update_count(acc, characters[i], 1))
            is_full = i + 1 >= window
            return bind(
                advanced,
                lambda acc: acc.withField(
                    "least", when(is_full, least(acc.least, acc.total))
                ),
            )

        initial_state = struct(
            repeat(char(lit(0)), _ASCII_SIZE).alias("counts"),
            lit(0).cast("long").alias("total"),
            lit(None).cast("long").alias("least"),
        )
        return aggregate(
            sequence(lit(0), size(characters) - 1), initial_state, advance_window
        ).least

    return math.log2(window) - bind(split(candidate, ""), find_min_total) / (
        _FIXED_POINT_SCALE * window
    )


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract each non-overlapping match as its `whole` text, the `value` of `group`, and its `end` offset.

    End offsets are running sums of the lengths of the matches and the gaps before them.
    """

    def locate_matches(matches: Column) -> Column:
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        match_structs = arrays_zip(
            matches.alias("whole"), values.alias("value"), ends.alias("end")
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _build_span(
    match: Column, order: int, kind: str, entropy: Column, whole_match: bool = False
) -> Column:
    """Build a span struct whose field order defines its sort order."""
    start = match.end - length(match.whole if whole_match else match.value)
    fields = {
        "start": start,
        "order": lit(order),
        "kind": lit(kind),
        "end": match.end,
        "entropy": entropy,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_pattern_spans(text: Column, rule: PatternRule, order: int) -> Column:
    matches = F.filter(
        _extract_matches(text, rule.pattern, rule.group),
        lambda match: length(match.value) >= rule.min_length,
    )
    return transform(
        matches,
        lambda match: _build_span(
            match, order, rule.kind, lit(None).cast("double"), rule.whole_match
        ),
    )


def _find_entropy_spans(
    text: Column, rule: EntropyRule, order: int, allow_list: Sequence[str]
) -> Column:
    char_class = rule.character_class
    max_length = rule.max_length or ""
    candidates = _extract_matches(
        text,
        f"(?<!{char_class}){char_class}{{{rule.window},{max_length}}}(?!{char_class})",
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match.value.rlike(allow_pattern)
        )
    spans = transform(
        candidates,
        lambda match: _build_span(
            match, order, rule.kind, max_window_entropy(match.value, rule.window)
        ),
    )
    return F.filter(
        spans, lambda span: span.entropy >= rule.min_bits - 1 / _FIXED_POINT_SCALE
    )


def scan_secrets(
    docs: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` array of spans with `kind`, `start`, `end` and, for entropy rules, the maximum `entropy`.

    Offsets are zero-based code point positions, and `end` is exclusive. A span covers only the secret value, not the
    key it is assigned to, unless its rule sets `whole_match`. Entropy candidates that contain a match for any regex in
    `allow_list` are suppressed; pattern matches never are. Rules are applied independently, so spans may overlap.
    Spans are sorted by start, then by rule order with pattern rules first. Runtime is linear in the text length, and
    no shuffle is required.

    Null or empty text produces an empty array. All rows are preserved, including duplicates and rows with a null id.
    """
    text = coalesce(col("text"), lit(""))
    rule_spans = [
        _find_pattern_spans(text, rule, order)
        for order, rule in enumerate(pattern_rules)
    ]
    rule_spans += [
        _find_entropy_spans(text, rule, order, allow_list)
        for order, rule in enumerate(entropy_rules, len(pattern_rules))
    ]
    if not rule_spans:
        raise ValueError("give at least one rule")
    sorted_spans = sort_array(concat(*rule_spans))
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end, span.entropy)
    )
    return docs.drop("secrets").withColumn("secrets", spans.cast(SPANS_SCHEMA))
