"""Interleave sources so that every prefix of the result matches their target shares.

This implements proportionate-fair (Pfair) scheduling using only DataFrame functions. Each slot in the mixture
holds one block of documents. Block ``i`` of a source with share ``w`` is released at slot ``floor(i / w)`` and
is due before slot ``ceil((i + 1) / w)``. Each slot is assigned to the released block with the earliest deadline,
which keeps every source less than one block from its target share at all times.

Every source is weighted individually, regardless of the number or size of sources. A document's rank within its
source determines its block, and ``deadline_slots`` assigns blocks to slots.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakelayers.functions.names import column
from lakelayers.llm.deadline_slots import assign_slots
from lakelayers.operators.skew import lookup_join, ordered_scan, get_shuffle_partitions
from lakelayers.sources.literals import create_literal_df
from lakelayers.tables.scratch import materialize, materialize_with_metrics

# Slots and positions are 64-bit integers.
_MAX_SLOTS = 2**62
_NULL_SOURCE_KEY = "1"
_SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

type Weights = Mapping[str | None, float] | DataFrame


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, *, source: str = "source"
) -> DataFrame:
    """Compute a ``weight`` per ``source`` from its document count raised to ``exponent``, downweighting large sources.

    Each weight is a target document count, capped at the source's size so that a small source does not end the
    mixture early. Documents with a null source are treated as a single source. Empty input returns no weights.
    """
    sizes = materialize(
        docs.groupBy(column(source).cast("string").alias("source")).agg(
            F.count("*").alias("size")
        )
    )
    # Safe to collect: n documents yield fewer than sqrt(2 n) distinct source sizes.
    histogram = sizes.groupBy("size").count().collect()
    scale = sum(size * n for size, n in histogram) / (
        math.fsum(size**exponent * n for size, n in histogram) or 1
    )
    target_count = F.least(
        "size", F.rint(scale * F.pow("size", float(exponent))).cast("bigint")
    )
    return sizes.select("source", target_count.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row per document and epoch, with its position in the mixture.

    Adds ``target_share``, ``epoch``, the document's ``block`` within its source, that block's ``release``,
    ``deadline`` and ``slot``, the document's ``position``, and ``selected``. The mixture ends at the first
    slot whose source has no complete block left. Documents before that slot are selected and have consecutive
    positions starting at 0. The sampling order within a source depends only on the seed and the document ids,
    falling back to row content for null ids.

    Deadline ties are broken by ascending source name. A source without a positive weight is not selected and
    has a null schedule. An empty source's share is redistributed to the others. Duplicate rows and rows with
    a null id are treated as regular documents, regardless of their text. Input columns are preserved unless
    their names conflict with an added column. Empty input returns an empty result.

    Args:
        weights: Per-source weights, as a mapping or a DataFrame of ``source`` and integer ``weight``. The weight
            for None is shared by all null or unlisted sources.
        block_size: The number of documents per block.
        epochs: The maximum number of times a document may be used.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    quotas = _build_quotas(docs.sparkSession, weights)
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_key(source).alias("name"),
        column(doc_id).alias("id"),
    )
    counts = rows.groupBy("name").agg(
        F.count("*").alias("count"), F.count("id").alias("ids")
    )
    counts, metrics = materialize_with_metrics(
        counts, without_id=F.sum(F.col("count") - F.col("ids"))
    )
    sort_hash = F.xxhash64("id", F.lit(seed))
    # Hashing row content forces the counting passes to read every column, so only add it to the plan if needed.
    if metrics["without_id"]:
        sort_hash = F.when(
            F.col("id").isNull(), F.xxhash64(_content(), F.lit(seed))
        ).otherwise(sort_hash)
    rows = rows.select("row", "name", F.shiftrightunsigned(sort_hash, 1).alias("draw"))

    pool = F.when(F.col("quota").isNull(), _NULL_SOURCE_KEY).otherwise(F.col("name"))
    source_pools = counts.join(quotas, "name", "left").select(
        "name", "count", pool.alias("pool")
    )
    streams, totals = materialize_with_metrics(
        _build_streams(source_pools, quotas), size=F.sum("size"), length=F.sum("quota")
    )
    total_quota = totals["length"] or 1
    blocks, end_slot = _schedule_blocks(streams, total_quota, block_size, epochs)

    rows = lookup_join(
        rows,
        source_pools.join(streams, "pool").drop("pool"),
        ["name"],
        frequency="count",
    )
    ranked = _rank_within_streams(rows.drop("name", "count"), totals["size"] or 0)
    samples = ranked.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    samples = samples.withColumn("use", F.expr("epoch * size + rank")).withColumn(
        "block", F.expr(f"use DIV {block_size}")
    )
    scheduled = samples.join(blocks, ["stream", "block"], "left").withColumns(
        {
            "target_share": F.coalesce(F.col("quota") / total_quota, F.lit(0.0)),
            "position": F.expr(f"slot * {block_size} + use % {block_size}"),
            "selected": F.coalesce(F.col("slot") < end_slot, F.lit(False)),
        }
    )
    input_columns = (
        F.col("row")[field].alias(field)
        for field in docs.columns
        if field.lower() not in _SCHEDULE_COLUMNS
    )
    return scheduled.select(*input_columns, *_SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    source: str = "source",
    doc_id: str = "doc_id",
    **options: int,
) -> DataFrame:
    """Return the documents selected by ``schedule_sources``, unchanged and ordered by mixture position."""
    rows = docs.select(
        F.struct("*").alias("doc"),
        column(source).alias("source"),
        column(doc_id).alias("doc_id"),
    )
    return (
        schedule_sources(rows, weights, **options)
        .filter("selected")
        .orderBy("position")
        .select("doc.*")
    )


def _source_key(source: str) -> Column:
    """Build a non-null join key that preserves source order and sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("0"), column(source).cast("string")), F.lit(_NULL_SOURCE_KEY)
    )


def _build_quotas(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and convert them to an integer ``quota`` per ``name``."""
    if not isinstance(weights, DataFrame):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        integer_weights = _to_integer_weights(list(weights.values()))
        weights = create_literal_df(
            spark, zip(weights, integer_weights), "source string, weight bigint"
        )
    elif (
        not isinstance(weights.schema["weight"].dataType, IntegralType)
        or weights.filter("weight < 0").head()
    ):
        raise ValueError("the weights in a table must be whole and not negative")
    return weights.groupBy(_source_key("source").alias("name")).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("quota")
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to proportional integers: exact if their sum fits in 62 bits, otherwise rounded to that precision."""
    exact_weights = [
        Fraction(int(weight) if weight == int(weight) else float(weight))
        for weight in weights
    ]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    if any(weight.denominator > 1 for weight in exact_weights):
        # Recover the simple ratio that floats such as 0.7 and 0.3 represent up to rounding error.
        approx_shares = [share.limit_denominator() for share in shares]
        if all(
            math.isclose(share, approx, rel_tol=1e-15)
            for share, approx in zip(shares, approx_shares)
        ):
            shares = approx_shares
    scale = min(math.lcm(*(share.denominator for share in shares)), _MAX_SLOTS)
    return [max(round(share * scale), 1) if share else 0 for share in shares]


def _build_streams(source_pools: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each ``pool`` with its ``size``, ``quota`` (if positive) and ``stream`` (total size of preceding pools)."""
    sizes = (
        source_pools.groupBy("pool")
        .agg(F.sum("count").alias("size"))
        .withColumn("mixture", F.lit(0))
    )
    pool_offsets = ordered_scan(sizes, ["mixture"], "pool", "size").withColumn(
        "stream", F.expr("running_total - size")
    )
    positive_quotas = quotas.filter("quota > 0").withColumnRenamed("name", "pool")
    return pool_offsets.join(positive_quotas, "pool", "left").select(
        "pool", "stream", "size", "quota"
    )


def _schedule_blocks(
    streams: DataFrame, total_quota: int, block_size: int, epochs: int
) -> tuple[DataFrame, int]:
    """Return the ``release``, ``deadline`` and ``slot`` per ``stream`` and ``block``, and the mixture's end slot.

    Each stream is scheduled through its first incomplete block. The earliest incomplete block ends the mixture.
    """

    def deadline_expr(block_col: str) -> Column:
        return F.expr(
            f"((CAST({block_col} AS decimal(19)) + 1) * {total_quota} + quota - 1) DIV quota"
        )

    streams = streams.filter("quota > 0").withColumn(
        "missing", F.expr(f"size * {epochs} DIV {block_size}")
    )
    in_range = (F.col("missing") + 1) / F.col(
        "quota"
    ) * total_quota * block_size < _MAX_SLOTS
    horizon, overflow_count = streams.agg(
        F.max(F.when(in_range, deadline_expr("missing"))), F.count_if(~in_range)
    ).first()
    if overflow_count:
        raise ValueError(
            "a weight is so small that the positions of its documents would overflow"
        )

    # Generate blocks in chunks so that a large stream is spread across partitions.
    chunk_size = 1024
    num_partitions = get_shuffle_partitions(streams.sparkSession)
    chunks = streams.selectExpr(
        "stream",
        "quota",
        "missing",
        f"explode(sequence(0L, missing, {chunk_size}L)) AS first",
    )
    block_index = F.expr(
        f"explode(sequence(first, least(first + {chunk_size - 1}, missing)))"
    )
    blocks = chunks.repartition(num_partitions, "stream", "first").withColumn(
        "block", block_index
    )
    blocks = blocks.select(
        "stream",
        "block",
        F.expr("block = missing").alias("unfilled"),
        F.expr(f"CAST(block AS decimal(19)) * {total_quota} DIV quota").alias(
            "release"
        ),
        deadline_expr("block").alias("deadline"),
    )
    end_slot = F.min(F.when(F.col("unfilled"), F.col("slot")))
    blocks, metrics = materialize_with_metrics(
        assign_slots(blocks, horizon or 0), end=end_slot
    )
    return blocks.drop("unfilled"), metrics["end"] or 0


def _content() -> Column:
    return F.xxhash64(F.col("row").cast("string"))


def _rank_within_streams(rows: DataFrame, total_rows: int) -> DataFrame:
    """Assign each row a zero-based rank within its stream, ordered by the ``draw`` hash.

    The streams are concatenated and range-partitioned into one slice per task. Hashes are uniform, so a row's
    position can be estimated from its hash, and partitions stay balanced even when stream sizes are skewed.
    The broadcast offsets have at most one row per partition boundary.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    relative_position = (
        F.col("stream") + F.col("draw") / 2.0**63 * F.col("size")
    ) / (total_rows + 1)
    rows = rows.withColumn(
        "slice", F.floor(relative_position * num_partitions).cast("int")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stream").orderBy("slice")
    ) - F.col("count")
    offsets = (
        rows.groupBy("stream", "slice")
        .count()
        .select("stream", "slice", preceding_count.alias("before"))
    )
    # Break ties between duplicate ids by row content so that ranks are deterministic across task retries.
    window = Window.partitionBy("stream", "slice").orderBy("draw", _content())
    numbered = rows.repartitionById(num_partitions, "slice").withColumn(
        "number", F.row_number().over(window)
    )
    with_offsets = numbered.join(
        F.broadcast(offsets.filter("before > 0")), ["stream", "slice"], "left"
    )
    return with_offsets.withColumn("rank", F.expr("coalesce(before, 0) + number - 1"))
