"""Line-by-line parsing and validation of uploaded prices.

Spark's CSV reader repairs malformed quoting and trims numbers before casting them. Uploads need a
validation status per line instead, so the record grammar is defined as a regular expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

PRICE_FIELDS = ("store_id", "item_id", "wm_yr_wk", "sell_price")

# Possessive quantifiers prevent backtracking, so matching time is linear in the field length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(PRICE_FIELDS)) + r"\z"
_WEEK_PATTERN = r"\A[0-9]{1,18}\z"
_PRICE_PATTERN = r"\A(?:[0-9]+(?:\.[0-9]+)?)?\z"


def parse_price_lines(uploads: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``status`` and, if the status is ``ok``, four typed fields.

    The other statuses are ``blank``, ``header``, ``malformed``, ``bad_key`` and ``bad_price``.
    An empty price is accepted as null, and nothing is trimmed.
    """
    terminated = when(col("line").rlike(_RECORD_PATTERN), concat("line", lit(",")))
    fields = transform(
        regexp_extract_all(terminated, lit(f"{_FIELD_PATTERN},"), 1), _unquote
    )
    # Wrap in explode so each line is split only once, however many downstream filters use it.
    with_fields = uploads.withColumn("fields", explode(array(fields)))

    store, item, week, price = map(col, PRICE_FIELDS)
    status = (
        when(coalesce("line", lit("")) == "", "blank")
        .when(col("fields") == lit(list(PRICE_FIELDS)), "header")
        .when(isnull("fields"), "malformed")
        .when((store == "") | (item == "") | ~week.rlike(_WEEK_PATTERN), "bad_key")
        .when(~price.rlike(_PRICE_PATTERN), "bad_price")
        .otherwise("ok")
    )
    typed = (store, item, week.try_cast("long"), price.try_cast("double"))
    is_valid = col("status") == "ok"
    return (
        with_fields.withColumns(
            {name: get("fields", k) for k, name in enumerate(PRICE_FIELDS)}
        )
        .withColumn("status", status)
        .withColumns(
            {name: when(is_valid, value) for name, value in zip(PRICE_FIELDS, typed)}
        )
        .drop("fields")
    )


def get_accepted_prices(parsed: DataFrame) -> DataFrame:
    """Return the typed price fields and ``line_id`` of each valid line."""
    return parsed.filter("status = 'ok'").select(*PRICE_FIELDS, "line_id")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection ``reason``. Headers are not rejected."""
    rejected = parsed.filter("status NOT IN ('ok', 'header')")
    return rejected.selectExpr("line_id", "file_name", "line", "status AS reason")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
