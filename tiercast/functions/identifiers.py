"""Identifier conventions for series, days and hierarchy nodes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

# Retail series attributes, in the order they appear in a node id.
ATTRIBUTES = ("item_id", "dept_id", "cat_id", "store_id", "state_id")

# The product and location dimensions, each ordered from coarsest to finest grain.
RETAIL_SPEC = (("cat_id", "dept_id", "item_id"), ("state_id", "store_id"))

# Node id placeholders for a rolled-up attribute and for an unknown (null) attribute value.
ALL = "<...>"
UNKNOWN = "<null>"

ID_SEPARATOR = "_"


def series_id(raw_id: Column | str) -> Column:
    """Remove the first ``_evaluation`` from a raw sales id; later ones are part of the name."""
    return regexp_replace(raw_id, "(?s)^(.*?)_evaluation", "$1")


def day_index(label: Column | str) -> Column:
    """Extract the day number N from a ``d_N`` label."""
    return regexp_replace(label, "^d_", "").cast("long")


def coalesce_unknown(attribute: str) -> Column:
    """Cast the attribute to string and replace nulls with ``UNKNOWN``, keeping the column name."""
    return expr(f"coalesce(string(`{attribute}`), '{UNKNOWN}') AS `{attribute}`")
