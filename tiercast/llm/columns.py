"""Column expressions and helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tiercast.functions.arrays import let

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id.

    It sorts by id, with nulls last. Rows with the same id and text count as one document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def stash_columns(
    df: DataFrame, exclude: Sequence[str] = (), /, **temp_cols: Column
) -> DataFrame:
    """Add temporary columns, renaming the input columns to avoid name collisions.

    Columns in ``exclude`` can be referenced by ``temp_cols`` but are dropped from the result.
    """
    input_cols = df.drop(*exclude).columns if exclude else df.columns
    stashed_cols = [
        quoted_col(name).alias(f"_given_{k}") for k, name in enumerate(input_cols)
    ]
    return df.select(
        *stashed_cols, *(column.alias(name) for name, column in temp_cols.items())
    )


def restore_columns(
    stashed: DataFrame, original: DataFrame, /, **added: Column
) -> DataFrame:
    """Undo ``stash_columns`` on ``original``, then append or overwrite the ``added`` columns."""
    columns = {
        name.lower(): col(f"_given_{k}").alias(name)
        for k, name in enumerate(original.columns)
    }
    columns |= {name: column.alias(name) for name, column in added.items()}
    return stashed.select(*columns.values())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array with an associative operator, such as sum or max.

    Doubling the stride on each pass takes O(n log n) time, whereas appending to an array inside
    ``aggregate`` would take O(n^2).
    """

    def scan_level(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, k: when(k >= stride, combine(get(acc, k - stride), x)).otherwise(
                x
            ),
        )

    def scan_array(array: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(levels, array, scan_level)

    return let(values, scan_array)


def cumulative_lengths(strings: Column) -> Column:
    """Return each string's end offset, in code points, within the concatenated strings."""
    return prefix_scan(transform(strings, lambda s: length(s)), lambda a, b: a + b)
