"""Lake layout: storage paths, event logs and the catalog schema."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakelayers.functions.names import quoted
from lakelayers.functions.rule_names import CHECKED_LAYERS, dataset_name
from lakelayers.operators.unions import union_with_label
from lakelayers.sources.event_log import EventLog, Outbox
from lakelayers.tables import catalog
from lakelayers.tables.files import Location, SavedState
from lakelayers.tables.scratch import create_scratch_folder

QUALITY_TAG = "quality"


@dataclass(frozen=True)
class Lake:
    """A data lake, defined by a root folder on any Spark-supported file system and a catalog schema.

    ::

        {root}/{table}/raw       landing files (read-only)
        {root}/{table}/bronze    published layers
        {root}/{table}/silver
        {root}/{table}/state     raw and current-state tables, inferred schema, progress
        {root}/_system/logs      one event log per job
        {root}/_system/reports   monitoring tables
    """

    spark: SparkSession
    root: str
    schema: str

    def __post_init__(self):
        catalog.validate_name(self.schema, "schema")
        object.__setattr__(self, "root", Location(self.spark, self.root).qualified())

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch folder, with a unique schema name."""
        return cls(spark, create_scratch_folder(spark), f"lake_{uuid.uuid4().hex}")

    def folder(self, table: str, subfolder: str) -> str:
        """Return the path of a table's subfolder, such as ``bronze``."""
        return f"{self.root}/{table}/{subfolder}"

    def landing_folder(self, table: str) -> str:
        """Return the path where the table's source files land."""
        return self.folder(table, "raw")

    def progress(self, table: str) -> SavedState:
        """Return the saved state that tracks the table's refresh progress and each layer's source version."""
        return SavedState(self.spark, self.folder(table, "state/progress"))

    def report_folder(self, name: str) -> str:
        """Return the storage path of a monitoring table."""
        return f"{self.root}/_system/reports/{name}"

    def log(self, job_id: str) -> EventLog:
        """Return the event log of a job, such as ``bronze``."""
        return EventLog(self.spark, f"{self.root}/_system/logs/{job_id}")

    def outbox(self, layer: str, table: str) -> Outbox:
        """Return the outbox that buffers a table's events until they are written to the layer's log."""
        return Outbox(
            self.log(layer),
            dataset_name(layer, table),
            self.folder(table, f"state/outbox-{layer}"),
        )

    def events(self) -> DataFrame:
        """Return all events logged by the bronze and silver jobs, with the job ID in ``log_name``."""
        return union_with_label(
            {job_id: self.log(job_id).read() for job_id in CHECKED_LAYERS}, "log_name"
        )

    def catalog_name(self, dataset: str) -> str:
        """Return the dataset's schema-qualified name, quoted for SQL."""
        return f"{quoted(self.schema)}.{quoted(dataset)}"

    def create_schema(self) -> None:
        """Create the catalog schema if it does not exist. The lake's jobs use only this schema."""
        catalog.create_schema(self.spark, self.schema, f"{self.root}/_system/schema")

    def replace(self, path: str, rows: DataFrame) -> None:
        """Overwrite a lake folder with ``rows``. Existing data is preserved if computing them fails."""
        self.create_schema()
        catalog.replace_folder(rows, path, self.schema)

    def publish(
        self, dataset: str, path: str, table_schema: StructType, quality: str
    ) -> None:
        """Register an existing folder in the catalog with a quality tag."""
        self.create_schema()
        catalog.publish(
            self.spark,
            self.catalog_name(dataset),
            path,
            table_schema,
            {QUALITY_TAG: quality},
        )

    def is_published(self, dataset: str) -> bool:
        """Return whether the dataset is registered in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(dataset))

    def has(self, dataset: str) -> bool:
        """Return whether the dataset is published, or is a layer with at least one completed write."""
        layer, _, table = dataset.partition("_")
        if self.is_published(dataset):
            return True
        files = (
            Location(self.spark, self.folder(table, layer)).names()
            if layer in CHECKED_LAYERS
            else []
        )
        return any(not name.startswith(("_", ".")) for name in files)

    def quality(self, dataset: str) -> str | None:
        """Return the dataset's quality tag, or ``None`` if it is not published."""
        if not self.is_published(dataset):
            return None
        return catalog.get_table_tag(
            self.spark, self.catalog_name(dataset), QUALITY_TAG
        )

    def table(self, dataset: str) -> DataFrame:
        """Read a dataset by name, re-registering a layer missing from the catalog (e.g. with no metastore)."""
        layer, _, table = dataset.partition("_")
        if layer in CHECKED_LAYERS and not self.is_published(dataset):
            # Prefer the saved schema: partition column types cannot be reliably inferred from folder names.
            path = self.folder(table, layer)
            schema_json = self.progress(table).load().get(f"{layer}_columns")
            table_schema = (
                StructType.fromJson(schema_json)
                if schema_json
                else self.spark.read.parquet(path).schema
            )
            self.publish(dataset, path, table_schema, layer)
        return self.spark.table(self.catalog_name(dataset))

    def finished_table(self, dataset: str) -> DataFrame:
        """Read a dataset for downstream use, raising if it is a layer whose last write did not complete."""
        layer, _, table = dataset.partition("_")
        if layer in CHECKED_LAYERS and self.progress(table).load().get(layer, {}).get(
            "writing"
        ):
            raise RuntimeError(
                f"{dataset} may be stale or half written; refresh it before whatever is built on it"
            )
        return self.table(dataset)
