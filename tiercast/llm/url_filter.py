"""URL allowlists and blocklists, matched by an equi-join on hash prefixes.

Each URL is expanded into lookup expressions, each a host suffix followed by a directory prefix of
the path. Each rule is indexed by one expression. The join key is the first four bytes of the
SHA-256 digest, and candidate matches are verified against the full digest and the rule's path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    startswith,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tiercast.llm.columns import restore_columns, stash_columns, text_or_empty
from tiercast.runtime import materialize, step_materializer

VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 16 * 2**20
RULE_OVERHEAD_BYTES = 128

# Captures the host and the path of a URL.
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. Precedence goes to the longest rule, then
    the longest host, then block over allow. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    Hosts are ASCII-lowercased but not otherwise normalised. A null URL or one without ``://`` has
    an empty host and path. A rule without a host matches nothing, and one without a path matches
    every path. The output has one row per input row, including duplicates.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}, not {default!r}")
    url = text_or_empty("url")
    parsed = stash_columns(
        pages,
        host=_ascii_lower(regexp_extract(url, URL_PATTERN, 1)),
        path=regexp_extract(url, URL_PATTERN, 2),
    )
    with step_materializer(pages.sparkSession, "urls") as materializer:
        rule_index = materializer(_index_rules(rules, prefix_bytes))
        matches = _match_rules(
            parsed.select("host", "path").distinct(), rule_index, prefix_bytes
        )
        matches = materialize(matches, "url-rules")
    return restore_columns(
        parsed.join(matches, ["host", "path"], "left"),
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules and add the digest and hash prefix of each rule's host and directory."""
    normalised = rules.filter("host <> ''").select(
        _ascii_lower(col("host")).alias("rule_host"),
        text_or_empty("path").alias("rule_path"),
        "verdict",
    )
    path = col("rule_path")
    digest = _digest(col("rule_host"), _path_prefix(path, _count(path, "/")))
    return normalised.distinct().withColumns(
        {"rule_digest": digest, "prefix": substring(digest, 1, prefix_bytes)}
    )


def _match_rules(
    urls: DataFrame, rule_index: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched host and path."""
    rule = concat("rule_host", "rule_path")
    max_dots, max_path_depth, n_bytes, n_invalid = rule_index.agg(
        F.max(_count(col("rule_host"), r"\.")),
        F.max(_count(col("rule_path"), "/")),
        F.sum(octet_length(rule) + RULE_OVERHEAD_BYTES),
        count_if(~text_or_empty("verdict").isin(*VERDICTS)),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict that is not one of {VERDICTS}"
        )
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        rule_index = broadcast(rule_index)

    expressions = _expression_digests(urls, (max_dots or 0) + 1, max_path_depth or 0)
    hashed = expressions.withColumn("prefix", substring("digest", 1, prefix_bytes))
    # An equality here would become a second join key, and the short prefix would save nothing.
    is_match = startswith("digest", "rule_digest") & startswith("path", "rule_path")
    precedence = struct(
        length(rule), length("rule_host"), "verdict", rule.alias("rule")
    )
    return (
        hashed.join(rule_index, "prefix")
        .filter(is_match)
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _expression_digests(
    urls: DataFrame, max_labels: int, max_path_depth: int
) -> DataFrame:
    """Return the ``digest`` of each lookup expression, up to the depth of the deepest rule."""
    host, path = col("host"), col("path")
    label_counts = sequence(lit(1), least(_count(host, r"\.") + 1, lit(max_labels)))
    path_depths = sequence(lit(0), least(_count(path, "/"), lit(max_path_depth)))
    expanded = urls.withColumn("labels", explode(label_counts))
    expanded = expanded.withColumn("folders", explode(path_depths))
    host_suffix = expr("substring_index(host, '.', -labels)")
    digest = _digest(host_suffix, _path_prefix(path, col("folders")))
    return expanded.select("host", "path", digest.alias("digest"))


def _path_prefix(path: Column, n: Column) -> Column:
    """Return the path up to and including its ``n``th slash."""
    prefix = call_function("substring_index", path, lit("/"), n)
    return when(n > 0, concat(prefix, lit("/"))).otherwise("")


def _digest(host: Column, path_prefix: Column) -> Column:
    return unhex(sha2(concat_ws("#", host, path_prefix), 256))


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _ascii_lower(host: Column) -> Column:
    return translate(host, UPPER_CASE, UPPER_CASE.lower())
