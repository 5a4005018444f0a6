"""Load a table from landing files through the raw, current-state, bronze and silver layers."""

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.functions.keys import key_not_null
from lakelayers.functions.paths import FILE_NAME
from lakelayers.functions.rule_names import CHECKED_LAYERS, LAYERS, dataset_name
from lakelayers.operators.duplicates import ROW_COUNT
from lakelayers.operators.history import compact_changes
from lakelayers.operators.latest import Versioning
from lakelayers.operators.unions import union_all
from lakelayers.plans.lake import QUALITY_TAG, Lake
from lakelayers.plans.layers import LayerCheckResult, recheck_layer, write_layer
from lakelayers.plans.run_log import RunLog
from lakelayers.plans.spec import TableSpec
from lakelayers.sources.event_log import Outbox
from lakelayers.sources.landing import open_landing
from lakelayers.sources.literals import no_rows
from lakelayers.streaming.ingest import CHANGE_DIGEST, CHANGE_PERIOD, ingest
from lakelayers.streaming.upsert import upsert
from lakelayers.tables.append import AppendTable
from lakelayers.tables.files import Location, bulk_listing_conf
from lakelayers.tables.keyed import KeyedTable
from lakelayers.tables.partitioned import PartitionedKeyedTable
from lakelayers.tables.schemas import check_comparable

logger = logging.getLogger(__name__)

# Layers that can be requested in a refresh.
REFRESHABLE_LAYERS = ("raw", *CHECKED_LAYERS)


class TableLoad:
    """Incremental loader for a single table in a lake.

    All progress is stored with the table, so any process can resume an interrupted load,
    and every step is idempotent. Only one process may load a given table at a time.

    With ``defer_logs``, events stay in their outboxes so the caller can batch log writes across tables.
    """

    def __init__(self, lake: Lake, spec: TableSpec, *, defer_logs: bool = False):
        lake.create_schema()
        self.lake = lake
        self.spec = spec
        self._defer_logs = defer_logs
        self._progress = lake.progress(spec.name)
        self._open(self._progress.load().get("generation", 0))

    def refresh(
        self,
        layers: Sequence[str] = CHECKED_LAYERS,
        *,
        full: bool = False,
        run_time: dt.datetime | None = None,
    ) -> dict[str, LayerCheckResult]:
        """Refresh the layers once with the available data and log their check results.

        Args:
            layers: ``raw`` ingests new files. ``bronze`` includes ingestion and the upsert.
                ``silver`` is built from the stored bronze table.
            full: Reset the load state and reload from the current landing files.
            run_time: The timestamp to log. Defaults to the current time.

        Returns:
            The row count and rule counts of each checked layer; empty until the first file has landed.
        """
        validate_layers(layers, full=full)
        if full:
            self._start_over()
        layers_to_check = [layer for layer in CHECKED_LAYERS if layer in layers]
        with self._logging(), bulk_listing_conf(self.lake.spark):
            if "raw" in layers and "bronze" not in layers:
                self._ingest()
            return (
                self._refresh_checked(layers_to_check, run_time)
                if layers_to_check
                else {}
            )

    def ingest(self) -> None:
        """Append the rows of new landing files to the raw table."""
        with self._logging(), bulk_listing_conf(self.lake.spark):
            self._ingest()

    def compact(self, cutoff: object) -> None:
        """Remove raw changes that were already superseded as of the sequence value ``cutoff``.

        All later changes are retained. The state at or after the cutoff can still be rebuilt, and load
        progress is unaffected.
        """
        if self.raw.exists():
            self.raw.thin(
                lambda changes_df: compact_changes(
                    changes_df, self._versioning(changes_df), cutoff
                )
            )

    def upsert(self) -> None:
        """Merge all pending raw batches into the current-state table in a single pass."""
        self.current.finish_merge()
        last_merged_batch = self.current.last_batch()
        latest_batch = self.raw.last_batch()
        if latest_batch > last_merged_batch:
            changes_df = self.raw.read(after=last_merged_batch).drop(
                CHANGE_DIGEST, CHANGE_PERIOD
            )
            # No type can be inferred from a header-only CSV file, so the sequence column may not exist yet.
            if self.spec.sequence in changes_df.columns or not changes_df.isEmpty():
                self._merge(changes_df, batch_id=latest_batch)

    def backfill(self, history_df: DataFrame) -> None:
        """Merge changes that did not come from landing files. A full refresh discards them."""
        self._merge(history_df)

    def table(self, layer: str) -> DataFrame:
        """Read the stored ``raw``, ``scd1``, ``bronze`` or ``silver`` layer."""
        if layer in ("raw", "scd1"):
            return (self.raw if layer == "raw" else self.current).read()
        return self.lake.table(dataset_name(layer, self.spec.name))

    def describe(self) -> DataFrame:
        """Return one row per stored dataset: quality tag, publication status, row counts and column flags."""
        summaries = []
        for layer in LAYERS:
            dataset = dataset_name(layer, self.spec.name)
            df = self.table(layer)
            is_published = self.lake.is_published(dataset)
            quality = (
                self.raw.tags()[QUALITY_TAG]
                if layer == "raw"
                else self.lake.quality(dataset)
            )
            summaries.append(
                df.select(
                    F.lit(dataset).alias("table_name"),
                    F.lit(quality).cast("string").alias("quality"),
                    F.lit(is_published).alias("published"),
                    F.count("*").alias("row_total"),
                    F.count_if(~key_not_null(self.spec.keys)).alias("null_key_rows"),
                    F.lit(FILE_NAME in df.columns).alias("has_file_name"),
                    F.lit(ROW_COUNT in df.columns).alias("has_row_count"),
                )
            )
        return union_all(summaries)

    def _open(self, generation: int) -> None:
        spark, spec = self.lake.spark, self.spec
        self._generation = generation
        self.raw = AppendTable(
            spark, self._state_path("raw"), tags={QUALITY_TAG: "raw"}
        )
        if spec.partition_by:
            self.current = PartitionedKeyedTable(
                spark, self._state_path("scd1"), spec.keys, spec.partition_by
            )
        else:
            path = self._state_path("scd1")
            self.current = KeyedTable(
                spark, path, spec.keys, buckets=spec.buckets, database=self.lake.schema
            )

    def _state_path(self, name: str) -> str:
        return self.lake.folder(
            self.spec.name, f"state/generation-{self._generation}/{name}"
        )

    def _start_over(self) -> None:
        """Switch to an empty generation, resetting progress, schema, raw and current state in a single save."""
        retained_state = (
            {"former_columns": self.current.columns().jsonValue()}
            if self.current.exists()
            else {}
        )
        self._progress.save(generation=self._generation + 1, **retained_state)
        self._open(self._generation + 1)

    @contextmanager
    def _logging(self) -> Iterator[None]:
        try:
            yield
        finally:
            if not self._defer_logs:
                Outbox.deliver(
                    self.lake.outbox(layer, self.spec.name)
                    for layer in REFRESHABLE_LAYERS
                )

    def _ingest(self) -> None:
        spark, spec = self.lake.spark, self.spec
        if spec.raw.source:
            source = spec.raw.source(spark)
        else:
            folder = self.lake.landing_folder(spec.name)
            source = open_landing(
                spark, folder, spec.landing, self._state_path("schema"), spec.versioning
            )
        ingest(
            source,
            self.raw,
            self._raw_rows,
            lambda line_count: self._run().skipped_lines(
                line_count, self.raw.last_batch()
            ),
        )

    def _raw_rows(self, decoded_df: DataFrame) -> DataFrame:
        raw_config = self.spec.raw
        df = self.spec.landing.raw_rows(decoded_df)
        if raw_config.transform:
            df = raw_config.transform(df)
        check_comparable(self.raw.columns(), df.schema, self.spec.versioning.compared)
        if raw_config.redeliveries:
            df = raw_config.redeliveries.unseen(df, self.raw, self.spec.sequence)
        return df

    def _versioning(self, changes_df: DataFrame) -> Versioning:
        """Return the versioning, omitting tie-break columns not yet inferred from a text source (all null so far)."""
        spec = self.spec
        if spec.landing.schema or not spec.landing.is_text:
            return spec.versioning
        return replace(
            spec.versioning,
            tie_break=tuple(
                name for name in spec.tie_break if name in changes_df.columns
            ),
        )

    def _merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        upsert(
            self.current, changes_df, self._versioning(changes_df), batch_id=batch_id
        )

    def _run(self, run_time: dt.datetime | None = None) -> RunLog:
        # The refresh counter only advances on completion, so a restart resumes the interrupted run.
        progress = self._progress.load()
        return RunLog(
            self.lake,
            self.spec,
            progress.get("refreshes", 0) + 1,
            progress.get("failures", 0) + 1,
            run_time,
        )

    def _refresh_checked(
        self, layers: Sequence[str], run_time: dt.datetime | None
    ) -> dict[str, LayerCheckResult]:
        """Refresh the layers. A run that already logged counts resumes from stored data; newer data starts a new run."""
        run = self._run(run_time)
        logged_layers = [layer for layer in CHECKED_LAYERS if run.has_logged(layer)]
        if not logged_layers:
            return self._complete(run, layers)
        try:
            results = self._complete(
                run,
                (
                    []
                    if "silver" in logged_layers
                    else [name for name in layers if name != "bronze"]
                ),
            )
        except Exception:
            # If silver fails on the stored bronze table, recovery is only possible if rebuilding bronze can change it.
            if "bronze" not in layers or not (
                self.spec.bronze.changes_rows or self._is_bronze_behind()
            ):
                raise
            logger.exception(
                "%s: run %d ends without its silver layer", self.spec.name, run.refresh
            )
            self._complete(run, [])
        else:
            if "bronze" not in layers or not self._is_bronze_behind():
                return {
                    layer: results.get(layer)
                    or recheck_layer(self.lake, self.spec, layer)
                    for layer in layers
                }
        return self._complete(self._run(run_time), layers)

    def _complete(
        self, run: RunLog, layers: Sequence[str]
    ) -> dict[str, LayerCheckResult]:
        builders = {"bronze": self._build_bronze, "silver": self._build_silver}
        results = {}
        try:
            for layer in layers:
                if (result := run.logged(layer, builders[layer])) is None:
                    logger.info("%s: nothing has landed yet", self.spec.name)
                    return results
                results[layer] = result
        except Exception:
            self._progress.save(failures=run.attempt)
            raise
        self._progress.save(refreshes=run.refresh, failures=0)
        return results

    def _is_bronze_behind(self) -> bool:
        self._ingest()
        self.upsert()
        return self._progress.load().get("bronze", {}).get(
            "built_from"
        ) != _get_source_version(self.current)

    def _build_bronze(self) -> LayerCheckResult | None:
        self._ingest()
        self.upsert()
        current_table = self.current if self.current.exists() else self._emptied()
        if current_table is None:
            return None
        df = current_table.read()
        self.lake.publish(
            dataset_name("scd1", self.spec.name),
            current_table.snapshot_path(),
            df.schema,
            "bronze",
        )
        return self._build("bronze", df, _get_source_version(current_table))

    def _build_silver(self) -> LayerCheckResult | None:
        bronze_state = self._progress.load().get("bronze", {})
        if not (bronze_state or self._is_stored("bronze")):
            return None
        bronze_df = self.lake.finished_table(dataset_name("bronze", self.spec.name))
        return self._build(
            "silver",
            bronze_df,
            bronze_state.get("origin"),
            counted_by=bronze_state.get("keys", ()),
        )

    def _build(
        self,
        layer: str,
        upstream_df: DataFrame,
        source_version: dict | None,
        counted_by: Sequence[str] = (),
    ) -> LayerCheckResult:
        """Rewrite a layer's stale data, or just rerun its checks if it is up to date.

        ``source_version`` identifies the current-state version that ``upstream_df`` is a copy of. A
        transform can have arbitrary dependencies, so a layer with one saves no ``origin`` and is always rewritten.
        """
        keys = self.spec.checked_keys(layer)
        layer_state = self._progress.load().get(layer, {})
        target_version = None if self.spec.layer(layer).changes_rows else source_version
        is_reusable = (
            target_version
            and layer_state.get("origin")
            and tuple(layer_state["keys"]) == keys
            and self._is_stored(layer)
        )
        if is_reusable and layer_state["origin"] == target_version:
            return recheck_layer(self.lake, self.spec, layer)
        stale_partitions = (
            self._stale_partitions(keys, layer_state["origin"], target_version)
            if is_reusable
            else None
        )
        # A partial overwrite leaves the other partitions valid, so a restart does not need to rewrite them.
        self._progress.save(
            **{
                layer: ({} if stale_partitions is None else layer_state)
                | {"writing": True}
            }
        )
        result = write_layer(
            self.lake,
            self.spec,
            layer,
            upstream_df,
            counted_by=counted_by,
            partitions=stale_partitions,
        )
        schema_json = (
            self.table(layer).schema.jsonValue() if self.spec.partition_by else None
        )
        layer_state = {
            "origin": target_version,
            "built_from": source_version,
            "keys": keys,
        }
        self._progress.save(**{layer: layer_state, f"{layer}_columns": schema_json})
        return result

    def _stale_partitions(
        self, keys: Sequence[str], previous_version: dict, target_version: dict
    ) -> DataFrame | None:
        """Return the partitions changed since ``previous_version``, or ``None`` if a full rewrite is needed."""
        # Duplicates on any key other than the primary key may span partitions.
        is_same_table = (
            previous_version["state"] == target_version["state"] == self.current.path
        )
        if self.spec.partition_by and is_same_table and keys == self.spec.keys:
            return self.current.changed_since(previous_version["version"])
        return None

    def _is_stored(self, layer: str) -> bool:
        return Location(
            self.lake.spark, self.lake.folder(self.spec.name, layer)
        ).exists()

    def _emptied(self) -> KeyedTable | None:
        """Return an empty current-state table after a full refresh finds no files, so stale layers are cleared."""
        schema_json = self._progress.load().get("former_columns")
        if not schema_json:
            return None
        spark = self.lake.spark
        empty_table = KeyedTable(spark, self._state_path("empty"), self.spec.keys)
        empty_table.merge(
            no_rows(spark, StructType.fromJson(schema_json)), lambda df: df
        )
        return empty_table


def validate_layers(layers: Sequence[str], *, full: bool) -> None:
    """Raise ``ValueError`` if the layer selection is not valid for a refresh."""
    if not layers or not set(layers) <= set(REFRESHABLE_LAYERS):
        raise ValueError(f"layers must be among {REFRESHABLE_LAYERS}, not {layers!r}")
    if full and "bronze" not in layers:
        raise ValueError("a full refresh must include the bronze layer")


def _get_source_version(current_table: KeyedTable) -> dict:
    return {"state": current_table.path, "version": current_table.version()}
