"""Infer the primary key of a change feed, where a key repeats for each version of its record.

Upserting on an incomplete key overwrites distinct records, but any column that changes between versions looks
like a missing key column. The search therefore adds one column at a time, with no limit on key size, and only
if the column is named like an identifier, distinguishes rows with the same ordering values, is a sequential
counter within the key, or is one of a few low-cardinality columns that make every row unique.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakelayers.functions.json_text import to_lossless_json
from lakelayers.functions.keys import key_hash
from lakelayers.functions.names import column, columns

# Matches names such as id, order_no, custkey and orderId.
IDENTIFIER = re.compile(r"(?i:(^|_)(id|code|no|number)|key)$|[a-z]I[dD]$")

# Thresholds for gain, the factor by which adding a column multiplies the distinct key count.
# They separate key columns from slowly changing attributes and from estimation noise.
_CLEAR_GAIN, _SOME_GAIN, _NOISE = 1.33, 1.1, 1.03
# A column is low-cardinality if its distinct count is at most this multiple of its gain.
_VALUES_PER_SPLIT = 10
# Maximum key collision rate with a sequence column (True, since ties are expected) and without one (False).
_COLLISIONS = {True: 0.1, False: 0.01}

# Sketches of 2**14 registers have about 1% error, and one scan's sketches use under 4 MB per task.
_SKETCH_BITS = 14
_SKETCHES_PER_SCAN = 200


class InferredKey(NamedTuple):
    """An inferred key and its exact counts.

    Attributes:
        columns: The key columns.
        distinct_keys: The number of rows that an upsert on this key would keep.
        colliding_rows: The number of distinct rows beyond the first with the same key and ordering values.
    """

    columns: tuple[str, ...]
    distinct_keys: int
    colliding_rows: int


def approx_distinct(hashes: Column) -> Column:
    """Build an aggregate that estimates the number of distinct non-null hashes."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashes, _SKETCH_BITS))


def infer_key(
    changes: DataFrame, cardinalities: Mapping[str, int], order_by: Sequence[str]
) -> InferredKey | None:
    """Return the inferred key with exact counts, or None if there is no key with few enough collisions.

    Args:
        cardinalities: The distinct value count of each candidate key column.
        order_by: The columns that order versions, sequence column first. Empty for an unversioned table.
    """
    search = _KeySearch(changes, cardinalities, order_by)
    key = search.pruned(search.grown())
    if not key:
        return None
    versions = search.rows.groupBy(*columns([*key, *order_by])).agg(
        F.count_distinct(search.content).alias("_rows")
    )
    per_key = versions.groupBy(*columns(key)).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_versions")
    )
    key_count, row_count, versions = per_key.select(
        F.count("*"), F.sum("_rows"), F.sum("_versions")
    ).first()
    is_valid = row_count - versions <= _COLLISIONS[bool(order_by)] * row_count
    return (
        InferredKey(
            tuple(name for name in cardinalities if name in key),
            key_count,
            row_count - versions,
        )
        if is_valid
        else None
    )


class _KeySearch:
    content = "_content"

    def __init__(
        self,
        changes: DataFrame,
        cardinalities: Mapping[str, int],
        order_by: Sequence[str],
    ):
        self.rows = changes.withColumn(
            self.content, F.xxhash64(to_lossless_json(F.struct("*")))
        )
        self._values = cardinalities
        self._order = list(order_by)
        self._counts: dict[frozenset[str], int] = {frozenset(): 1}

    def grown(self) -> list[str]:
        """Build a key by greedily adding qualifying columns: identifier-like names first, then in column order."""
        non_constant = (
            name for name, cardinality in self._values.items() if cardinality > 1
        )
        key = []
        remaining = sorted(non_constant, key=lambda name: not IDENTIFIER.search(name))
        if remaining:
            key.append(remaining.pop(0))
        while remaining:
            all_columns = [*key, *remaining]
            self._measure(
                [
                    [self.content],
                    all_columns,
                    *self._with_order([key, *([*key, name] for name in remaining)]),
                ]
            )
            next_column = next(
                self._justified(key, remaining, self._is_unique(all_columns)), None
            )
            if next_column is None:
                break
            key.append(next_column)
            remaining.remove(next_column)
        return key

    def pruned(self, key: list[str]) -> list[str]:
        """Remove key columns made redundant by later additions, least selective first."""
        while len(key) > 1:
            subkeys = {col: [name for name in key if name != col] for col in key}
            self._measure(self._with_order([key, *subkeys.values()]))
            ranked = sorted(reversed(key), key=lambda col: -self._count(subkeys[col]))
            redundant = (
                col
                for col in ranked
                if not any(self._justified(subkeys[col], [col], self._is_unique(key)))
            )
            if (col := next(redundant, None)) is None:
                break
            key = subkeys[col]
        return key

    def _justified(
        self, key: list[str], candidates: list[str], can_be_unique: bool
    ) -> Iterator[str]:
        def gain(name: str, *extra_columns: str) -> float:
            return self._count([*key, name, *extra_columns]) / self._count(
                [*key, *extra_columns]
            )

        low_cardinality = [
            name
            for name in candidates
            if self._values[name] <= _VALUES_PER_SPLIT * gain(name)
        ]
        for name in candidates:
            is_identifier = bool(IDENTIFIER.search(name))
            determines_key = self._values[name] * _NOISE >= self._count([*key, name])
            if (
                (
                    is_identifier
                    and gain(name)
                    > (_NOISE if can_be_unique or determines_key else _CLEAR_GAIN)
                )
                or gain(name, *self._order) > (_SOME_GAIN if self._order else _NOISE)
                or (can_be_unique and name in low_cardinality and gain(name) > _NOISE)
            ):
                yield name
        integer_columns = (
            name
            for name in candidates
            if isinstance(self.rows.schema[name].dataType, IntegralType)
        )
        yield from self._counters(
            key, [name for name in integer_columns if gain(name) > _CLEAR_GAIN]
        )

    def _counters(self, key: list[str], candidates: list[str]) -> list[str]:
        """Return the columns that form a gapless sequence starting at 0 or 1 for nearly every key value."""
        if not candidates:
            return []

        def is_gapless(value: Column) -> Column:
            bit = F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.pmod(value, 64).cast("int")
            )
            expected_bits = (
                F.least(F.try_subtract(F.max(value), F.min(value)), F.lit(63)) + 1
            )
            return F.min(value).isin(0, 1) & (
                F.bit_count(F.bit_or(bit)) == expected_bits
            )

        flags = [
            is_gapless(column(name)).alias(f"_{index}")
            for index, name in enumerate(candidates)
        ]
        per_key = self.rows.groupBy(*columns(key)).agg(*flags)
        gapless_rates = per_key.select(
            *(F.avg(F.col(f"_{index}").cast("int")) for index in range(len(flags)))
        ).first()
        return [
            name for name, rate in zip(candidates, gapless_rates) if rate * _NOISE >= 1
        ]

    def _is_unique(self, names: Sequence[str]) -> bool:
        return self._count(names) * _NOISE >= self._count([self.content])

    def _with_order(self, column_sets: list[list[str]]) -> list[list[str]]:
        return [*column_sets, *([*names, *self._order] for names in column_sets)]

    def _count(self, names: Iterable[str]) -> int:
        return self._counts[frozenset(names)]

    def _measure(self, column_sets: Iterable[Sequence[str]]) -> None:
        for batch in batched(
            set(map(frozenset, column_sets)) - self._counts.keys(), _SKETCHES_PER_SCAN
        ):
            counts = self.rows.select(
                F.array(*(approx_distinct(key_hash(sorted(names))) for names in batch))
            )
            self._counts.update(zip(batch, counts.first()[0]))
