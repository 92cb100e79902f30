"""Candidate span extraction, labeling functions and feature extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tiercast.functions.arrays import let
from tiercast.llm.columns import cumulative_lengths
from tiercast.llm.pii.gazetteer import WORD_PATTERN_BY_POSITION, is_in_gazetteer
from tiercast.llm.pii.kinds import COMMON_WORDS, NON_PII_CUES, PiiKind

CONTEXT_CHARS = 40
LABELERS = (
    "usual_form",
    "check",
    "first_word",
    "last_word",
    "common_word",
    "cue",
    "harmless_cue",
)

# Features not used by any labeler, as (candidate field, regex) pairs.
FEATURE_PATTERNS = {
    "quoted": ("before", r"[\"'`]\z"),
    "assigned": ("before", r"[:=][ \"'`]*\z"),
    "starts_line": ("before", r"(?:\A|\n)\z"),
    "ends_clause": ("after", r"\A(?:[.,;\n]|\z)"),
    "long": ("value", r"\A.{24}"),
}


def find_candidates(text: Column, kind: PiiKind) -> Column:
    """Return the leftmost non-overlapping matches of a kind's pattern.

    Each has its ``value``, its ``start`` and ``end`` in code points, and the context ``before`` and
    ``after`` it. Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, k: Column) -> Column:
            return struct(
                values[k].alias("value"),
                (end - length(values[k])).alias("start"),
                end.alias("end"),
                right(gaps[k], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[k + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        with_gaps = transform(values, lambda value, k: concat(gaps[k], value))
        return transform(cumulative_lengths(with_gaps), build_candidate)

    def locate_if_nonempty(values: Column) -> Column:
        candidates = let(split(text, kind.pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_if_nonempty)


def extract_features(
    candidate: Column, kind: PiiKind, gazetteer_matches: Column | None = None
) -> Column:
    """Return the ``LABELERS`` votes, followed by a 0/1 flag for each of ``FEATURE_PATTERNS``.

    A vote is 1 (positive), -1 (negative) or 0 (abstain). ``gazetteer_matches`` holds the entries
    of a user-supplied gazetteer that were found in the candidate's document.
    """
    value = candidate["value"]
    before = candidate["before"]
    abstain = lit(0)

    def match_vote(text: Column, template: str, alternatives: str | None) -> Column:
        return (
            text.rlike(template % alternatives).cast("int") if alternatives else abstain
        )

    # A cue counts if at most two words separate it from the span.
    cue_template = r"(?iU)\b(?:%s)(?:\W+\w+){0,2}\W+\z"
    votes = {
        "usual_form": match_vote(value, r"\A(?:%s)\z", kind.usual_form),
        "check": when(kind.check(value), 1).otherwise(-1) if kind.check else abstain,
        "first_word": match_vote(
            value, r"(?iU)\A\P{L}*+(?:%s)\P{L}", _regex_alternation(kind.first_words)
        ),
        "last_word": match_vote(
            value, r"(?iU)\b(?:%s)\z", _regex_alternation(kind.last_words)
        ),
        "common_word": -match_vote(
            value, r"(?iU)(?<!\p{L})(?:%s)(?!\p{L})", _regex_alternation(COMMON_WORDS)
        ),
        "cue": match_vote(before, cue_template, kind.cues),
        "harmless_cue": -match_vote(before, cue_template, NON_PII_CUES),
    }
    if gazetteer_matches is not None:
        for position in WORD_PATTERN_BY_POSITION:
            gazetteer_vote = is_in_gazetteer(
                gazetteer_matches, value, kind, position
            ).cast("int")
            votes[f"{position}_word"] = greatest(
                votes[f"{position}_word"], gazetteer_vote
            )
    flags = [
        candidate[field].rlike(pattern).cast("int")
        for field, pattern in FEATURE_PATTERNS.values()
    ]
    return array(*(votes[name] for name in LABELERS), *flags)


def _regex_alternation(words: str) -> str:
    return "|".join(words.split())
