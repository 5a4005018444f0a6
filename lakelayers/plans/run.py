"""Entry point for refreshing registered tables and running monitoring jobs."""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from itertools import batched

from pyspark import inheritable_thread_target

from lakelayers.functions.rule_names import CHECKED_LAYERS, table_name_from_dataset
from lakelayers.plans.lake import Lake
from lakelayers.plans.load import REFRESHABLE_LAYERS, TableLoad, validate_layers
from lakelayers.plans.monitor import MonitorSpec, follow_logs, refresh_report
from lakelayers.plans.spec import TableSpec
from lakelayers.sources.event_log import Outbox

logger = logging.getLogger(__name__)

# Number of tables whose events are batched into a single file per log.
_TABLES_PER_LOG_FILE = 200


class RefreshSkipped(RuntimeError):
    """A table was skipped because a direct or transitive upstream dependency failed."""


class RefreshFailed(RuntimeError):
    """Some tables failed to refresh. ``errors`` maps each to its exception; all other tables succeeded."""

    def __init__(self, errors: dict[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = errors


def run(
    lake: Lake,
    mode: str,
    tables: Sequence[TableSpec] = (),
    *,
    monitor: MonitorSpec = MonitorSpec(),
    **options,
) -> None:
    """Run one of the lake's jobs.

    Args:
        mode: ``default`` calls ``refresh_tables`` with ``tables`` and ``options``,
            ``monitoring`` calls ``refresh_report`` with ``monitor``, and ``live`` calls ``follow_logs``.
    """
    match mode:
        case "default":
            refresh_tables(lake, tables, **options)
        case "monitoring":
            refresh_report(lake, monitor)
        case "live":
            follow_logs(lake)
        case _:
            raise ValueError(f"mode must be default, monitoring or live, not {mode!r}")


def refresh_tables(
    lake: Lake,
    tables: Sequence[TableSpec],
    *,
    layers: Sequence[str] = CHECKED_LAYERS,
    full: bool = False,
    run_time: dt.datetime | None = None,
    concurrency: int = 8,
) -> None:
    """Refresh the tables concurrently so that small ones do not leave the cluster idle.

    Each table waits for its upstream dependencies. A failure stops only the affected table and its
    downstream tables, and is raised at the end. Dependency cycles and inputs that neither these
    tables nor the lake provide are rejected before anything is written.
    """
    validate_layers(layers, full=full)
    duplicate_names = [
        name
        for name, count in Counter(spec.name.lower() for spec in tables).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(f"tables are registered more than once: {duplicate_names}")
    specs = {spec.name: spec for spec in tables}
    outputs = {dataset for spec in tables for dataset in spec.datasets}
    if unknown_inputs := sorted(
        {
            name
            for spec in tables
            for name in spec.inputs
            if name not in outputs and not lake.has(name)
        }
    ):
        raise ValueError(f"these inputs are unknown: {unknown_inputs}")
    dependencies = {
        spec.name: _get_upstream_tables(spec) & specs.keys() for spec in tables
    }
    refresh_order = list(TopologicalSorter(dependencies).static_order())
    futures: dict[str, Future] = {}

    def refresh_table(name: str) -> None:
        # Upstream tables are submitted first, so waiting for them here cannot deadlock the pool.
        if failed_upstreams := sorted(
            upstream for upstream in dependencies[name] if futures[upstream].exception()
        ):
            raise RefreshSkipped(f"skipped, because it reads {failed_upstreams}")
        try:
            TableLoad(lake, specs[name], defer_logs=True).refresh(
                layers, full=full, run_time=run_time
            )
        except Exception:
            logger.exception("%s: the refresh failed", name)
            raise

    with ThreadPoolExecutor(concurrency) as pool:
        for name in refresh_order:
            futures[name] = pool.submit(
                inheritable_thread_target(lake.spark)(refresh_table), name
            )
        for names in batched(refresh_order, _TABLES_PER_LOG_FILE):
            wait([futures[name] for name in names])
            Outbox.deliver(
                lake.outbox(layer, name)
                for name in names
                for layer in REFRESHABLE_LAYERS
            )
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if errors:
        raise RefreshFailed(errors) from next(iter(errors.values()))


def _get_upstream_tables(spec: TableSpec) -> set[str]:
    return {table_name_from_dataset(dataset) for dataset in spec.inputs} - {spec.name}
