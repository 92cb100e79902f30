"""Salt hot join keys to mitigate data skew."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tiercast.functions.literals import array_literal
from tiercast.runtime import get_task_count

HOT_KEY_SHARE = 0.01
MIN_MEMBERS_PER_SALT = 200_000
MAX_HOT_NODES = 50_000


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join raw facts to one dimension table per join key, using an ``inner`` or ``left`` join.

    A single pass finds hot keys that may account for ``HOT_KEY_SHARE`` of the facts. Their
    dimension rows are replicated once per task, and their fact rows are salted by input partition
    so that they stay as evenly distributed as when they were read.
    """
    n_salts = get_task_count(facts.sparkSession)
    frequent_keys = facts.freqItems(list(dimensions), HOT_KEY_SHARE).first()
    joined = facts.withColumn("_origin", spark_partition_id() % n_salts)
    for (key, dimension), hot_keys in zip(dimensions.items(), frequent_keys):
        key_type = facts.schema[key].dataType.simpleString()
        is_hot = array_contains(array_literal(hot_keys, key_type), col(key))
        max_salt = when(is_hot, n_salts - 1).otherwise(0)
        replicated = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        salted = joined.withColumn("_salt", when(is_hot, col("_origin")).otherwise(0))
        joined = salted.join(replicated, [key, "_salt"], how)
    return joined.drop("_origin", "_salt")


@dataclass(frozen=True)
class NodeSalting:
    """Salts the join keys of large hierarchy nodes, such as the grand total.

    Join ``spread(members)`` with ``replicate(nodes)`` on ``unique_id`` and ``salt``.
    """

    members_per_salt: int
    hot_nodes: DataFrame | None

    @classmethod
    def for_nodes(cls, node_sizes: DataFrame) -> "NodeSalting":
        """Size the salt buckets so that at most ``MAX_HOT_NODES`` nodes need to be broadcast."""
        total_size, max_size = node_sizes.agg(F.sum("size"), F.max("size")).first()
        members_per_salt = max(MIN_MEMBERS_PER_SALT, (total_size or 0) // MAX_HOT_NODES)
        if (max_size or 0) <= members_per_salt:
            return cls(members_per_salt, None)
        n_salts = ceil(col("size") / members_per_salt).alias("_salts")
        return cls(
            members_per_salt,
            node_sizes.select("unique_id", n_salts).filter("_salts > 1"),
        )

    def spread(self, members: DataFrame) -> DataFrame:
        """Hash each ``(unique_id, bottom_id)`` row to one of its node's salts."""
        if self.hot_nodes is None:
            return members.withColumn("salt", lit(0))
        with_salt_counts = members.join(broadcast(self.hot_nodes), "unique_id", "left")
        salt = expr("int(pmod(xxhash64(bottom_id), coalesce(_salts, 1)))")
        return with_salt_counts.withColumn("salt", salt).drop("_salts")

    def replicate(self, nodes: DataFrame) -> DataFrame:
        """Replicate each node row once per salt, deriving the salt count from its ``size``."""
        if self.hot_nodes is None:
            return nodes.withColumn("salt", lit(0))
        max_salt = f"int((size - 1) DIV {self.members_per_salt})"
        return nodes.withColumn("salt", expr(f"explode(sequence(0, {max_salt}))"))
