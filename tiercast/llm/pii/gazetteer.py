"""A user-supplied gazetteer of any size, joined to the corpus and never collected to the driver.

Each row has a ``kind`` such as ``person``, a case-insensitive alphabetic ``word``, and its ``place``
in a span, ``first`` or ``last``. A match triggers the labeler for that position, just like the
built-in word lists. Duplicate rows count once, and rows with a null or an unknown kind or place
match nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    regexp_substr,
    sort_array,
)

from tiercast.functions.arrays import sorted_contains
from tiercast.llm.columns import document_key
from tiercast.llm.pii.kinds import PiiKind
from tiercast.runtime import STEP_SETTINGS, materialize, override_session_settings

WORD_PATTERN_BY_POSITION = {"first": r"\p{L}++", "last": r"(?<!\p{L})\p{L}++\z"}


def get_lookup_keys(value: Column, kind: PiiKind) -> Column:
    """Return the gazetteer lookup keys for a candidate's first and last words."""
    return array(
        *(
            _lookup_key_at(value, kind, position)
            for position in WORD_PATTERN_BY_POSITION
        )
    )


def with_gazetteer_matches(
    documents: DataFrame, lookup_keys: Column, gazetteer: DataFrame
) -> DataFrame:
    """Add ``listed``, a sorted array of each row's ``lookup_keys`` found in the gazetteer.

    Rows are keyed by both ``doc_id`` and ``text``, so duplicate texts do not skew one task. Lookup
    keys are deduplicated per row, and adaptive query execution splits the skewed ones.
    """
    entries = gazetteer.select(
        _format_lookup_key(*map(col, ("kind", "place", "word"))).alias("entry")
    )
    keyed = documents.withColumn("key", document_key())
    lookups = keyed.select("key", explode(array_distinct(lookup_keys)).alias("entry"))
    grouped_matches = lookups.join(entries, "entry", "left_semi").groupBy("key")
    with override_session_settings(documents.sparkSession, STEP_SETTINGS):
        matched_entries = sort_array(collect_set("entry")).alias("listed")
        document_matches = materialize(
            grouped_matches.agg(matched_entries), "gazetteer-hits"
        )
    return keyed.join(document_matches, "key", "left")


def is_in_gazetteer(
    gazetteer_matches: Column, value: Column, kind: PiiKind, position: str
) -> Column:
    """Check whether a candidate's word at ``position`` is in its document's gazetteer matches."""
    return sorted_contains(gazetteer_matches, _lookup_key_at(value, kind, position))


def _lookup_key_at(value: Column, kind: PiiKind, position: str) -> Column:
    return _format_lookup_key(
        lit(kind.name),
        lit(position),
        regexp_substr(value, lit(WORD_PATTERN_BY_POSITION[position])),
    )


def _format_lookup_key(kind: Column, position: Column, word: Column) -> Column:
    return concat(kind, lit(" "), position, lit(" "), lower(word))
