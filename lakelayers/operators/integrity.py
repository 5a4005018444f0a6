"""Checks that tables agree: foreign keys, chains of parents, and two copies of one table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.keys import differing_fields, whole_key
from lakelayers.functions.names import column, columns
from lakelayers.operators.skew import estimated_bytes, lookup_join
from lakelayers.operators.unions import union_all
from lakelayers.tables.scratch import materialize_measured


def orphans(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    key: str,
    *measures: Column
) -> DataFrame:
    """The non-null foreign key values that no parent has, with ``measures`` over their children.

    Both sides are reduced to one row per value before they meet, so popular parents cause no skew.
    """
    named = (
        children.filter(column(foreign_key).isNotNull())
        .groupBy(column(foreign_key))
        .agg(*measures)
    )
    return named.join(
        parents.select(column(key).alias(foreign_key)).distinct(),
        foreign_key,
        "left_anti",
    )


def table_differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys on which two tables, each with one row per key, disagree in the columns that both have.

    ``difference`` is ``only_old``, ``only_new`` or ``changed``; for the last, ``changed_columns``
    names the columns. Null is a key value, and equals only null.
    """
    shared = [name for name in old.drop(*keys).columns if name in new.columns]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            whole_key(keys).alias("_key"), F.struct(*columns(shared)).alias(name)
        )

    before, after = F.col("_old"), F.col("_new")
    difference = (
        F.when(after.isNull(), "only_old")
        .when(before.isNull(), "only_new")
        .otherwise("changed")
    )
    changed = F.when(difference == "changed", differing_fields(before, after, shared))
    return (
        packed(old, "_old")
        .join(packed(new, "_new"), "_key", "full")
        .select(
            "_key.*", difference.alias("difference"), changed.alias("changed_columns")
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def parent_chains(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Follow every row's chain of parents to its end. ``key`` must be unique where it is not null.

    ``chain_state`` is ``rooted`` if the chain ends at a row without a parent, ``orphaned`` if it
    ends at one whose parent does not exist, and ``cyclic`` if it never ends. ``top_id`` is the
    last row of a chain that ends, and ``depth`` the number of steps to it.

    In each pass an unfinished row appends the whole stretch that its next ancestor has covered,
    so the passes grow with the logarithm of the depth. A chain that ends always has a row that
    finishes in the next pass; when a pass finishes none, only cycles are left. A pass writes
    only the rows that it extends.
    """
    unfinished = F.col("chain_state").isNull()
    chains = rows.filter(column(key).isNotNull()).select(
        column(key).alias("_id"),
        F.when(column(parent).isNull(), "rooted").alias("chain_state"),
        column(key).alias("top_id"),
        F.lit(0).cast("bigint").alias("depth"),
        column(parent).alias("_next"),
    )
    # Later passes change only the values of these rows, and add a state of at most eight bytes.
    size = estimated_bytes(chains) + 8 * F.count("*")
    chains, first = materialize_measured(chains, open=F.count_if(unfinished), size=size)
    finished = []
    still_open = first["open"]
    previously_open = None
    while still_open not in (0, previously_open):
        extended = _extended(
            chains.filter(unfinished), union_all([*finished, chains]), first["size"]
        )
        finished.append(chains.filter(~unfinished))
        chains, seen = materialize_measured(
            extended.toDF(*chains.columns), open=F.count_if(unfinished)
        )
        still_open, previously_open = seen["open"], still_open
    return union_all([*finished, chains]).select(
        F.col("_id").alias(key),
        F.coalesce("chain_state", F.lit("cyclic")).alias("chain_state"),
        F.when(~unfinished, F.col("top_id")).alias("top_id"),
        F.when(~unfinished, F.col("depth")).cast("int").alias("depth"),
    )


def _extended(
    open_chains: DataFrame, chains: DataFrame, stored_bytes: int
) -> DataFrame:
    """Each open chain followed by the stretch that starts at its ``_next`` row."""
    ahead = chains.toDF("_next", "_state", "_top", "_depth", "_beyond")
    missing = F.col("_top").isNull()
    return lookup_join(open_chains, ahead, ["_next"], stored_bytes=stored_bytes).select(
        "_id",
        F.when(missing, "orphaned").otherwise(F.col("_state")),
        F.coalesce("_top", "top_id"),
        F.col("depth") + F.coalesce(F.col("_depth") + 1, F.lit(0)),
        "_beyond",
    )
