"""Rule-based licence detection using only built-in Spark functions.

Each sentence is normalised and replaced by the ids of the known licence sentences it contains, or by an unknown
token if there are none. The resulting sequence is matched against ordered rules (German, Manabe and Inoue, "A
Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from txnrisk.llm.frames import bind
from txnrisk.llm.license_rules import (
    CATEGORIES,
    KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Terminal punctuation followed by whitespace, or a blank line. A single line break does not end a sentence, because
# notices are often wrapped.
_SENTENCE_END = r"[.!?]\s++|\n[ \t\r]*+\n\s*+"
_UNKNOWN_TOKEN = "<>"


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to lower-case, single-spaced words and numbers, without punctuation or comment markers."""
    words = regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence_ids(normalised: Column, sentences: Mapping[str, str]) -> Column:
    """The known sentences in a normalised one as `<first><second>`, in order of appearance, or null for none."""
    matches = (
        struct(
            regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(f"<{name}>").alias("name"),
        )
        for name, pattern in sentences.items()
    )
    matched_ids = array_join(
        sort_array(F.filter(array(*matches), lambda match: match.at > 0))["name"], ""
    )
    return bind(matched_ids, lambda ids: when(ids != "", ids))


def _build_sentence_sequence(
    text: Column, sentences: Mapping[str, str], cues: str
) -> Column:
    def encode_sentence(sentence: Column) -> Column:
        matched_ids = bind(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentences),
        )
        return coalesce(
            when(sentence.rlike(f"(?i){cues}"), matched_ids), lit(_UNKNOWN_TOKEN)
        )

    sequence = array_join(transform(split(text, _SENTENCE_END), encode_sentence), "")
    return when(text.rlike(f"(?i){cues}"), sequence).otherwise("")


def _match_license_rules(
    sequence: Column, rules: Sequence[LicenseRule], max_gap: int
) -> Column:
    patterns = [
        f"(?:{_UNKNOWN_TOKEN}){{0,{max_gap}}}".join(
            f"<{name}>" for name in rule.sentences
        )
        for rule in rules
    ]

    def find_rule_index(match: Column) -> Column:
        return coalesce(
            *(
                when(match.rlike(f"^{pattern}$"), i)
                for i, pattern in enumerate(patterns)
            )
        )

    def build_findings(rule_indices: Column) -> Column:
        names = lit([rule.license for rule in rules])
        ranks = lit([CATEGORIES.index(rule.category) for rule in rules])
        return struct(
            array_distinct(transform(rule_indices, lambda i: names[i])).alias(
                "licenses"
            ),
            lit(list(CATEGORIES))[
                array_max(transform(rule_indices, lambda i: ranks[i]))
            ].alias("license_category"),
            regexp_extract_all(sequence, lit(r"<(\w+)>")).alias("license_sentences"),
        )

    return bind(
        transform(
            regexp_extract_all(sequence, lit("|".join(patterns)), 0), find_rule_index
        ),
        build_findings,
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    cues: str = KEYWORD_PATTERN,
    max_gap: int = 2,
) -> DataFrame:
    """Add the detected `licenses`, the most restrictive `license_category` and matched `license_sentences` to `docs`.

    Both arrays are in order of appearance, and `licenses` is deduplicated. A rule's sentences must appear in order,
    with at most `max_gap` unknown sentences between consecutive ones. If several rules match at a sentence, the first
    in `rules` takes precedence and consumes its sentences. `cues` is a pre-filter regex that every known sentence
    must match.

    Texts are scanned in full, without a shuffle. A text with no licence, including a null or empty one, gets an empty
    `licenses` array and a null category. All rows are kept, including duplicates and rows with a null id.
    """
    sentence_ids = {name for rule in rules for name in rule.sentences}
    if (
        not sentence_ids
        or not sentence_ids <= set(sentences)
        or not all(re.fullmatch(r"\w+", name, re.ASCII) for name in sentences)
    ):
        raise ValueError(
            "rules must name known sentences, whose identifiers are letters, digits and underscores"
        )
    findings = bind(
        _build_sentence_sequence(col("text"), sentences, cues),
        lambda sequence: _match_license_rules(sequence, rules, max_gap),
    )
    return docs.drop("licenses", "license_category", "license_sentences").select(
        "*", inline(array(findings))
    )
