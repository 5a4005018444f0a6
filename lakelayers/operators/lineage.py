"""Transitive dependencies in the dataset lineage graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakelayers.operators.skew import hub_join
from lakelayers.tables.scratch import materialize, create_scratch_folder

_PAIR = ("upstream", "downstream")

# If no dataset's fan-out exceeds _MANY_READERS, joins cannot overload a task, so each iteration takes several hops.
_MANY_READERS, _LINKS_PER_PASS = 100, 8

# Maps (known paths, frontier of longest paths, current max hops) to (extended paths, new max hops).
type _Extension = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, int]]


def find_shortest_paths(
    links: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Return every reachable (``upstream``, ``downstream``) pair with its shortest path length in ``hops``.

    Cycles are allowed, and no dataset is paired with itself. ``sources``, a single-column DataFrame
    of distinct dataset names, limits the result to paths that start at those datasets.

    With ``sources``, a breadth-first search extends the frontier one hop at a time, so it generates only
    pairs that belong in the result. Otherwise, path doubling is used: a new shortest path of up to twice
    the current maximum length is a known path followed by one of exactly that length. Paths through
    high-degree datasets are extended across multiple tasks to avoid skew.
    """
    links = (
        links.filter(F.col("upstream") != F.col("downstream"))
        .select(*_PAIR)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    if sources is None:
        return _transitive_closure(
            links,
            lambda paths, frontier, max_hops: (
                _join_paths(paths, frontier),
                2 * max_hops,
            ),
        )

    links = materialize(links)
    has_hubs = (
        not links.groupBy("upstream")
        .count()
        .filter(F.col("count") > _MANY_READERS)
        .isEmpty()
    )

    def extend_frontier(
        _: DataFrame, paths: DataFrame, max_hops: int
    ) -> tuple[DataFrame, int]:
        if has_hubs:
            return _join_paths(paths, links), max_hops + 1
        for hops in range(max_hops, max_hops + _LINKS_PER_PASS):
            paths = _extend_paths_one_hop(paths, links, hops)
        return paths, max_hops + _LINKS_PER_PASS

    return _transitive_closure(
        links.join(sources.toDF("upstream"), "upstream", "left_semi"), extend_frontier
    )


def find_impacted_datasets(links: DataFrame, failing_datasets: DataFrame) -> DataFrame:
    """Return each dataset downstream of ``failing_datasets``, with its failing upstream count and the nearest one."""
    return (
        find_shortest_paths(links, failing_datasets)
        .groupBy(F.col("downstream").alias("dataset"))
        .agg(
            F.count("*").alias("failing_upstreams"),
            F.min(F.struct("hops", "upstream")).alias("nearest"),
        )
        .select(
            "dataset",
            "failing_upstreams",
            F.col("nearest.upstream").alias("nearest_failing"),
            "nearest.hops",
        )
    )


def _transitive_closure(first: DataFrame, extend: _Extension) -> DataFrame:
    """Extend the one-hop paths in ``first`` until the frontier is empty. Each iteration writes only new pairs."""
    spark = first.sparkSession
    new_paths = first
    max_hops = 1
    folder = create_scratch_folder(spark)
    while True:
        observation = Observation()
        is_frontier = F.col("hops") == max_hops
        new_paths.observe(
            observation, F.count_if(is_frontier).alias("longest")
        ).write.parquet(f"{folder}/{max_hops}")
        known_paths = spark.read.schema(first.schema).parquet(
            folder, recursiveFileLookup=True
        )
        if not observation.get["longest"]:
            return known_paths
        frontier = (
            spark.read.schema(first.schema)
            .parquet(f"{folder}/{max_hops}")
            .filter(is_frontier)
        )
        extended, next_max_hops = extend(known_paths, frontier, max_hops)
        new_paths = (
            extended.union(known_paths)
            .groupBy(*_PAIR)
            .agg(F.min("hops").alias("hops"))
            .filter(F.col("hops") > max_hops)
        )
        max_hops = next_max_hops


def _join_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each path to the suffixes that start where it ends, summing their hops."""
    next_segments = suffixes.select(
        F.col("upstream").alias("via"), "downstream", F.col("hops").alias("further")
    )
    return (
        hub_join(paths.withColumnRenamed("downstream", "via"), next_segments, "via")
        .filter(F.col("upstream") != F.col("downstream"))
        .select(*_PAIR, (F.col("hops") + F.col("further")).alias("hops"))
    )


def _extend_paths_one_hop(paths: DataFrame, links: DataFrame, hops: int) -> DataFrame:
    """Return ``paths`` plus the one-hop extensions of those with length ``hops``.

    ``paths`` is referenced only once, so the query plan grows linearly over repeated calls.
    """
    next_links = links.select(
        F.col("upstream").alias("via"), F.col("downstream").alias("next")
    )
    extended_path = F.struct(
        F.col("next").alias("downstream"), F.lit(hops + 1).alias("hops")
    )
    return (
        paths.join(
            next_links,
            (F.col("downstream") == F.col("via")) & (F.col("hops") == hops),
            "left",
        )
        .select(
            "upstream", F.inline(F.array(F.struct("downstream", "hops"), extended_path))
        )
        .filter(F.col("upstream") != F.col("downstream"))
        .groupBy(*_PAIR)
        .agg(F.min("hops").alias("hops"))
    )
