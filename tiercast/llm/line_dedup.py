"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so it only separates *segments* of repeated lines. Only
the first occurrence of each distinct segment is indexed in the suffix array; later occurrences are
already known to be full duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tiercast.functions.arrays import let
from tiercast.llm.columns import (
    document_key,
    restore_columns,
    prefix_scan,
    stash_columns,
)
from tiercast.llm.suffix_array import find_longest_earlier_matches, build_suffix_array
from tiercast.runtime import Materializer, materialize, step_materializer

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def dedup_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    Lines are split on line feeds and compared exactly. A run qualifies if it has at least
    ``min_lines`` lines and either at least ``min_chars`` characters (counting one per line ending)
    or a boilerplate line. A line is boilerplate if it contains a letter or digit and its
    occurrences in the corpus total at least ``min_chars`` characters. Blank lines, punctuation-only
    lines and rare short lines are therefore kept unless they are part of a longer repeat. The
    corpus is ordered by id (nulls last), then by line, so the first occurrence of every line is
    kept and repeats within a document are also removed.

    The added ``removed`` column lists the removed runs as zero-based ``start`` and exclusive
    ``end`` line numbers. No rows are dropped: a text may become empty, and null stays null. Rows
    with the same id and text are treated as one document and get the same result.
    """
    with step_materializer(documents.sparkSession, "lines") as store:
        segments = store(
            _find_repeated_segments(documents, store, min_lines, min_chars)
        )
        segment_lines = store(_get_first_segment_lines(segments))
        matches = find_longest_earlier_matches(
            build_suffix_array(segment_lines, store), store
        )

        first_occurrences = segment_lines.select("key", col("line").alias("start"))
        full_runs = segments.selectExpr("key", "start", "start + size(lines) AS end")
        full_runs = full_runs.join(first_occurrences, ["key", "start"], "left_anti")
        partial_runs = _filter_long_runs(
            matches.filter(col("length") >= min_lines), segment_lines, min_chars
        )
        removed_runs = materialize(
            _merge_runs(full_runs.unionByName(partial_runs)), "repeated-runs"
        )

    rows = stash_columns(documents, key=document_key(), text=col("text")).join(
        removed_runs, "key", "left"
    )
    text = when(isnull("removed"), col("text")).otherwise(_remove_runs(col("removed")))
    return restore_columns(
        rows, documents, text=text, removed=coalesce("removed", array())
    )


def _find_repeated_segments(
    documents: DataFrame, store: Materializer, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``lines`` of each segment long enough to contain a run.

    Short boilerplate lines get a ``size`` of ``min_chars``, so any run containing one meets the
    character threshold.
    """
    lines = documents.filter("text <> ''").select(document_key().alias("key"), "text")
    lines = lines.select(
        "key", posexplode(split("text", "\n")).alias("line", "content")
    )
    lines = lines.selectExpr(
        "*",
        "unhex(left(sha2(content, 256), 32)) AS digest",
        "length(content) + 1 AS size",
    )
    repeated = lines.groupBy("digest").count().filter("count > 1")
    repeated = repeated.join(
        _find_short_boilerplate(lines, min_chars), "digest", "left"
    )
    line_ids = store(
        repeated.drop("count").withColumn("symbol", monotonically_increasing_id())
    )

    size = greatest("size", "least_size").alias("size")
    sorted_lines = sort_array(collect_set(struct("line", "symbol", size)))
    numbered = (
        lines.join(line_ids, "digest").groupBy("key").agg(sorted_lines.alias("all"))
    )
    numbered = numbered.select("key", posexplode("all").alias("number", "one"))
    segments = numbered.groupBy("key", expr("one.line - number")).agg(
        sort_array(collect_list("one")).alias("all")
    )
    n_chars = expr("aggregate(all.size, 0L, (total, size) -> total + size)")
    return segments.filter(
        (F.size("all") >= min_lines) & (n_chars >= min_chars)
    ).selectExpr(
        "key",
        "all[0].line AS start",
        "transform(all, one -> struct(one.symbol, one.size)) AS lines",
    )


def _find_short_boilerplate(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return ``digest`` and ``least_size`` for short lines totalling at least ``min_chars``."""
    short_lines = lines.filter(
        (col("size") < min_chars) & col("content").rlike(LETTER_OR_DIGIT)
    )
    # Duplicate rows are the same document, so they must not count as extra occurrences.
    occurrences = short_lines.select("digest", "size", "key", "line").distinct()
    totals = occurrences.groupBy("digest").agg(F.sum("size").alias("n_chars"))
    boilerplate = totals.filter(col("n_chars") >= min_chars)
    return boilerplate.select("digest", lit(min_chars).alias("least_size"))


def _get_first_segment_lines(segments: DataFrame) -> DataFrame:
    """Return the lines of each segment's first occurrence, with suffix ids in corpus order."""
    first_occurrences = segments.groupBy("lines").agg(
        F.min(struct("key", "start")).alias("first")
    )
    end_offsets = prefix_scan(col("lines.size"), lambda a, b: a + b)
    lines_with_offsets = arrays_zip(
        col("lines").alias("one"), end_offsets.alias("end_char")
    )
    lines = first_occurrences.orderBy("first").select(
        "first.*",
        F.size("lines").alias("n_lines"),
        posexplode(lines_with_offsets).alias("offset", "at"),
    )
    return lines.selectExpr(
        "monotonically_increasing_id() AS suffix",
        "n_lines - offset AS remaining",
        "at.one.symbol",
        "key",
        "start + offset AS line",
        "at.end_char - at.one.size AS start_char",
        "at.end_char",
    )


def _filter_long_runs(
    matches: DataFrame, segment_lines: DataFrame, min_chars: int
) -> DataFrame:
    """Return matches of at least ``min_chars`` characters as line ranges in their documents."""
    first_lines = segment_lines.select("suffix", "key", "line", "start_char")
    last_lines = segment_lines.selectExpr("suffix AS last", "end_char")
    spans = matches.withColumn("last", expr("suffix + length - 1"))
    runs = spans.join(first_lines, "suffix").join(last_lines, "last")
    long_runs = runs.filter(col("end_char") - col("start_char") >= min_chars)
    return long_runs.selectExpr("key", "line AS start", "int(line + length) AS end")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs and collect them into a sorted array per document."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn("after_gap", col("start") > max_previous_end)
    numbered = flagged.withColumn("run", count_if("after_gap").over(window))
    merged = numbered.groupBy("key", "run").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("lines")
    )
    return merged.groupBy("key").agg(sort_array(collect_list("lines")).alias("removed"))


def _remove_runs(runs: Column) -> Column:
    def slice_between_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], F.size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return array_join(flatten(let(split("text", "\n"), slice_between_runs)), "\n")
