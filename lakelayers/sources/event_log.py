"""Read and write job event logs, stored in one append-only directory per job."""

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakelayers.operators.events import FLOW_PROGRESS, filter_by_event_type
from lakelayers.operators.rules import RuleCount
from lakelayers.operators.unions import union_all
from lakelayers.sources.literals import create_literal_df
from lakelayers.tables.files import Location, SavedState, literal_pattern

EVENT_COLUMNS = (
    "event_id bigint, timestamp timestamp_ntz, event_type string, run_id bigint, "
    "flow_name string, message string, details string"
)


@dataclass(frozen=True)
class Event:
    """A log entry. ``content`` is stored in ``details`` as JSON, keyed by event type."""

    timestamp: dt.datetime
    message: str
    content: Mapping[str, Any]
    event_type: str = FLOW_PROGRESS

    def details(self) -> str:
        """Serialize the content as compact JSON."""
        return json.dumps(
            {self.event_type: self.content}, separators=(",", ":"), ensure_ascii=False
        )

    def row(self, event_id: int, run_id: int, flow_name: str) -> tuple:
        """Return the event as a JSON-serializable tuple matching ``EVENT_COLUMNS``."""
        return (
            event_id,
            _to_utc_isoformat(self.timestamp),
            self.event_type,
            run_id,
            flow_name,
            self.message,
            self.details(),
        )


def build_quality_payload(
    dataset: str, rule_counts: Iterable[RuleCount]
) -> dict[str, Any]:
    """Convert rule counts to the event payload parsed by ``extract_rule_results``."""
    expectations = [
        {
            "name": count.name,
            "dataset": dataset,
            "passed_records": count.passed,
            "failed_records": count.failed,
        }
        for count in rule_counts
    ]
    return {"data_quality": {"expectations": expectations}}


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, matching the log timestamps."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stable_id(*parts: object) -> int:
    """Hash ``parts`` to a deterministic, non-negative 63-bit integer."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8], "big") >> 1


@dataclass(frozen=True)
class EventLog:
    """A job's event log, partitioned by write date with one file per write.

    Late events go to the partition for their write date, so readers never need to rescan older partitions.
    """

    spark: SparkSession
    path: str

    def days(self) -> list[str]:
        """Return the sorted date partition names."""
        return sorted(
            name
            for name in Location(self.spark, self.path).names()
            if not name.startswith("_")
        )

    def exists(self) -> bool:
        """Return whether the job has logged any events."""
        return bool(self.days())

    def write(self, relative_path: str, rows: Iterable[Sequence]) -> None:
        """Atomically write rows matching ``EVENT_COLUMNS`` to a single file at ``relative_path``."""
        staging_path = f"{self.path}/_writing-{uuid.uuid4().hex}"
        with Location(self.spark, staging_path).working_folder():
            create_literal_df(self.spark, rows, EVENT_COLUMNS).write.parquet(
                staging_path, mode="append"
            )
            (part_file,) = (
                name
                for name in Location(self.spark, staging_path).names()
                if name.startswith("part-")
            )
            Location(self.spark, f"{staging_path}/{part_file}").move_to(
                Location(self.spark, f"{self.path}/{relative_path}")
            )

    def read(self) -> DataFrame:
        """Read all events, or return an empty DataFrame if the job has never run."""
        if not self.exists():
            return create_literal_df(self.spark, [], EVENT_COLUMNS)
        return self.spark.read.schema(EVENT_COLUMNS).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, start_date: str = "") -> DataFrame:
        """Stream the events, reading each file once. Partitions before ``start_date`` are not scanned."""
        partitions = (
            ",".join(day for day in self.days() if day >= start_date) or start_date
        )
        path_glob = (
            f"{literal_pattern(self.path)}/{{{partitions}}}"
            if start_date
            else self.path
        )
        reader = self.spark.readStream.schema(EVENT_COLUMNS)
        return reader.parquet(path_glob, recursiveFileLookup=True)


class Outbox:
    """A buffer that persists a flow's events alongside its state until they are written to the log.

    A step's events and its step number are saved in a single write, so retries are idempotent.
    """

    def __init__(self, log: EventLog, flow_name: str, path: str):
        self.log = log
        self._flow_name = flow_name
        self._state = SavedState(log.spark, path)

    def last_step(self) -> int:
        """Return the highest step whose events were enqueued, or -1 if there is none."""
        return self._state.load().get("step", -1)

    def put(
        self, run_id: int, events: Sequence[Event], step: int | None = None
    ) -> None:
        """Enqueue events, skipping them if ``step`` is at or below the last enqueued step."""
        last_step = self.last_step()
        if step is not None and step <= last_step:
            return
        # The low byte of each event ID holds the event's index in this batch.
        base_id = (
            stable_id(
                self._flow_name, run_id, step, [event.details() for event in events]
            )
            >> 8
            << 8
        )
        rows = [
            event.row(event_id, run_id, self._flow_name)
            for event_id, event in enumerate(events, base_id)
        ]
        self._state.save(
            rows=self.waiting() + rows,
            file=None,
            step=last_step if step is None else step,
        )

    def waiting(self) -> list[Sequence]:
        """Return the pending event rows that have not been written to the log."""
        state = self._state.load()
        if (
            state.get("file")
            and Location(self.log.spark, f"{self.log.path}/{state['file']}").exists()
        ):
            return []
        return state.get("rows", [])

    @staticmethod
    def deliver(outboxes: Iterable["Outbox"]) -> None:
        """Flush all pending events, writing one file per log.

        Each outbox records the target file name before the write. After a failure, its events are
        rewritten only if that file does not exist.
        """
        pending_by_log: dict[str, dict[Outbox, list[Sequence]]] = {}
        for outbox in outboxes:
            if rows := outbox.waiting():
                pending_by_log.setdefault(outbox.log.path, {})[outbox] = rows
        for rows_by_outbox in pending_by_log.values():
            relative_path = f"{utc_now().date()}/{uuid.uuid4().hex}.parquet"
            for outbox in rows_by_outbox:
                outbox._state.save(file=relative_path)
            next(iter(rows_by_outbox)).log.write(
                relative_path, chain.from_iterable(rows_by_outbox.values())
            )
            for outbox in rows_by_outbox:
                outbox._state.save(rows=[], file=None)


def read_event_logs(
    spark: SparkSession,
    paths: Iterable[str],
    event_type: str = FLOW_PROGRESS,
    file_format: str = "parquet",
) -> DataFrame:
    """Read events of one type from any number of logs, regardless of producer. Duplicates are kept.

    Logs are unioned by column name, with missing columns filled with nulls.
    """
    log_dfs = [
        spark.read.load(path, file_format, recursiveFileLookup=True) for path in paths
    ]
    return filter_by_event_type(
        union_all(log_dfs or [create_literal_df(spark, [], EVENT_COLUMNS)]), event_type
    )


def _to_utc_isoformat(timestamp: dt.datetime) -> str:
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    ).isoformat()
