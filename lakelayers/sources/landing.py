"""Streaming sources for landing folders: read each new file once, in any format, with a declared or evolving schema."""

import re
from collections.abc import Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructType

from lakelayers.functions.footers import schema_fingerprint
from lakelayers.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from lakelayers.functions.names import column
from lakelayers.functions.paths import (
    FILE_NAME,
    PATH_ANCHOR,
    file_name,
    extract_partition_value,
)
from lakelayers.operators.latest import Versioning
from lakelayers.sources.inference import (
    column_names,
    extend_schema,
    infer_json_fields,
    to_storable_type,
)
from lakelayers.sources.lines import (
    FILE_URI,
    LINE,
    MALFORMED,
    POSITION,
    RESCUED_DATA,
    LineColumn,
    extract_csv_headers,
    declared_columns,
    decode_csv,
    decode_json,
)
from lakelayers.sources.ordering import cast_ordering_columns
from lakelayers.tables.files import Location, SavedState, literal_pattern
from lakelayers.tables.schemas import check_comparable, conform_to_schema, merge_schemas
from lakelayers.tables.scratch import materialize

# Delivery metadata columns that are not part of the record; the raw layer drops them.
DELIVERY_COLUMNS = ("year", "month", "day", RESCUED_DATA)

# Options that round-trip every value through Spark's CSV writer and reader. The reader parses an
# unquoted empty field as its nullValue, so that must be a sentinel that never occurs in source data.
_LOSSLESS_CSV_OPTIONS = {
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOSSLESS_WRITE_OPTIONS = {
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": _LOSSLESS_CSV_OPTIONS,
}
LOSSLESS_READ_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff\uffff"}
}

# By default, Spark's CSV reader ignores a mismatched header and maps columns by position.
_READER_DEFAULTS = {"recursiveFileLookup": "true", "enforceSchema": "false"}
_FOOTER_READERS = 8
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Up to this size, fetching a whole file costs about as much as fetching its footer.
_SMALL_FILE_BYTES = 1024**2
# Each schema read separately adds a scan to the plan, so above this count Spark's mergeSchema is tried first.
_SCHEMA_COUNT_THRESHOLD = 16


@dataclass(frozen=True)
class Landing:
    """Read configuration for one landing folder.

    Attributes:
        file_format: Any file format that Spark reads. Unless ``options`` are given, ``json`` and
            ``csv`` are decoded line by line, which tolerates malformed lines and differing headers.
        schema: Declared columns as DDL. If omitted, the schema is inferred from each batch of new
            files, persisted, and extended as columns appear.
        type_hints: Types, as DDL, for inferred JSON or CSV columns once they appear. Without a hint,
            a sequence or tie-break column gets the numeric or temporal type of most of its values.
        options: Options for Spark's native reader, such as ``sep`` or ``multiLine``.
        flag_malformed: Keep malformed lines as rows of nulls with ``malformed`` set to true, instead
            of skipping and counting them.
        rescue: Keep JSON values that match no declared column in ``_rescued_data``.
        folder_columns: Columns, as DDL, to populate from ``name=value`` partition folders in each file's path.
            When Spark's native reader infers the schema, other partition folders become string columns.
        dropped_columns: Columns to exclude from the raw table, if present.
        path_anchor: The folder at which the stored ``file_name`` starts.
        files_per_batch: Maximum number of files per batch. A refresh runs as many batches as it needs.
    """

    file_format: str = "parquet"
    schema: str | None = None
    type_hints: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    flag_malformed: bool = False
    rescue: bool = False
    folder_columns: str | None = None
    dropped_columns: tuple[str, ...] = DELIVERY_COLUMNS
    path_anchor: str = PATH_ANCHOR
    files_per_batch: int = 20_000

    def __post_init__(self):
        if (self.flag_malformed or self.type_hints) and not self.by_line:
            raise ValueError(
                "flag_malformed and type_hints need json or csv files and no reader options"
            )
        if self.rescue and not (
            self.by_line and self.file_format == "json" and self.schema
        ):
            raise ValueError(
                "rescue needs json files, a declared schema and no reader options"
            )
        if self.type_hints and self.schema:
            raise ValueError(
                "type_hints apply to an inferred schema, but one is declared"
            )

    @property
    def by_line(self) -> bool:
        """Whether files are decoded line by line instead of by Spark's native reader."""
        return self.file_format in ("json", "csv") and not self.options

    @property
    def is_text(self) -> bool:
        """Whether the format is text-based and therefore stores no column types."""
        return self.file_format in ("json", "csv", "xml")

    def hinted_types(self) -> dict[str, DataType]:
        """Return the ``type_hints`` keyed by column name."""
        return {hint.name: hint.dataType for hint in _columns(self.type_hints)}

    def raw_rows(self, decoded_df: DataFrame) -> DataFrame:
        """Prepare rows for the raw table: drop delivery columns, and add folder columns and ``file_name``."""
        uri = F.col(FILE_URI)
        drop_cols = [
            name
            for name in self.dropped_columns
            if not (self.rescue and name == RESCUED_DATA)
        ]
        path_cols = {
            c.name: extract_partition_value(uri, c.name).try_cast(c.dataType)
            for c in _columns(self.folder_columns)
        }
        path_cols[FILE_NAME] = file_name(uri, self.path_anchor)
        return decoded_df.drop(*drop_cols).withColumns(path_cols).drop(FILE_URI)


class Source(Protocol):
    """A streaming source for a raw table."""

    def stream(self) -> DataFrame | None:
        """Return the input stream, or ``None`` if the source location does not exist yet."""

    def decode(self, batch_df: DataFrame) -> DataFrame | None:
        """Decode a micro-batch into typed rows with ``FILE_URI``, or return ``None`` if it has no columns."""

    def skipped_lines(self) -> int:
        """Return the number of malformed lines skipped in the last batch. Available once that batch is written."""
        return 0


def open_landing(
    spark: SparkSession,
    folder: str,
    landing: Landing,
    schema_path: str,
    versioning: Versioning,
) -> Source:
    """Create a source for ``folder``, configured by ``landing``, that persists any inferred schema at ``schema_path``.

    The ``versioning`` columns are never given a type that would make them match or sort incorrectly.
    """
    if landing.by_line:
        source_cls = (
            _JsonLineSource if landing.file_format == "json" else _CsvLineSource
        )
    else:
        source_cls = _DeclaredSchemaSource if landing.schema else _InferredSchemaSource
    return source_cls(spark, folder, landing, schema_path, versioning)


@dataclass(frozen=True)
class RowStream(Source):
    """A source that wraps any stream of typed rows. ``file_name`` is derived from ``uri_column``, or null if unset."""

    rows: DataFrame
    uri_column: str | None = None

    def stream(self) -> DataFrame:
        """Return the stream with a ``FILE_URI`` column added."""
        uri = column(self.uri_column) if self.uri_column else F.lit(None)
        return self.rows.withColumn(FILE_URI, uri.cast("string"))

    def decode(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch unchanged."""
        return batch_df


@dataclass(frozen=True)
class _FolderSource(Source):
    spark: SparkSession
    folder: str
    landing: Landing
    schema_path: str
    versioning: Versioning

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Infer and cast the types of a text format's ordering columns that have no type hint."""
        order_cols = [
            name
            for name in self.versioning.order
            if name not in self.landing.hinted_types()
        ]
        type_state = SavedState(self.spark, f"{self.schema_path}-order")
        return cast_ordering_columns(
            df, order_cols, self.versioning.sequence, type_state
        )

    def _watch(
        self, file_format: str, schema: str, options: Mapping[str, str], *cols
    ) -> DataFrame | None:
        if not Location(self.spark, self.folder).exists():
            return None
        # The default maxFileAge skips files that are a week older than the newest one seen.
        reader = self.spark.readStream.options(
            **_READER_DEFAULTS,
            maxFilesPerTrigger=self.landing.files_per_batch,
            maxFileAge="36500d",
        )
        stream_df = reader.load(self.folder, file_format, schema, **options)
        return stream_df.select(
            *cols, stream_df.metadataColumn("_metadata")["file_path"].alias(FILE_URI)
        )


class _DeclaredSchemaSource(_FolderSource):
    """Reads files with Spark's native file stream and the declared schema."""

    def stream(self) -> DataFrame | None:
        return self._watch(
            self.landing.file_format, self.landing.schema, self.landing.options, "*"
        )

    def decode(self, batch_df: DataFrame) -> DataFrame:
        return batch_df


class _InferredSchemaSource(_FolderSource):
    """Streams the paths of new files and reads each batch with the schema inferred from it.

    A row stream fixes its schema at startup, and would silently drop a column that first appears
    in a file arriving at that moment. Here the schema is inferred from exactly the files that are
    read. Only their listing, at most ``files_per_batch`` entries, and a schema fingerprint for each
    small Parquet file are collected to the driver.
    """

    def stream(self) -> DataFrame | None:
        filters = {
            name: value
            for name, value in self.landing.options.items()
            if name.lower() == "pathglobfilter"
        }
        return self._watch(
            "binaryFile",
            _FILE_LISTING_SCHEMA,
            filters,
            "modificationTime",
            "path",
            "length",
        )

    def decode(self, batch_df: DataFrame) -> DataFrame | None:
        files = sorted(batch_df.select("modificationTime", "path", "length").collect())
        paths = [file.path for file in files]
        if not paths:
            return None
        fingerprints = self._digests(
            [file.path for file in files if file.length <= _SMALL_FILE_BYTES]
        )
        df = self._with_folder_values(self._read(paths, fingerprints), paths)
        if self.landing.is_text:
            df = self._in_order(df)
        schema_state = SavedState(self.spark, self.schema_path)
        stored_schema = StructType.fromJson(
            {"fields": schema_state.load().get("columns", [])}
        )
        schema = self._merged(stored_schema, df.drop(FILE_URI).schema)
        if schema != stored_schema:
            schema_state.save(columns=schema.jsonValue()["fields"])
        return conform_to_schema(df, merge_schemas(schema, df.schema))

    def _digests(self, paths: list[str]) -> dict[str, int | None]:
        """Return the ``schema_fingerprint`` of each Parquet file. Executors read the files in full."""
        if self.landing.file_format != "parquet" or len(paths) < 2:
            return {}
        files_df = self.spark.read.options(**_READER_DEFAULTS).load(
            list(map(literal_pattern, paths)), "binaryFile"
        )
        return dict(
            files_df.select("path", schema_fingerprint(F.col("content"))).collect()
        )

    def _read(
        self, paths: list[str], fingerprints: Mapping[str, int | None]
    ) -> DataFrame:
        """Read the files, in separate groups if their types conflict: Spark merges new columns, not widened types."""
        groups = _group_paths(paths, map(fingerprints.get, paths))
        read_separately = (
            1 < len(groups) <= _SCHEMA_COUNT_THRESHOLD and None not in groups
        )
        if (
            not read_separately
            and (merged_df := self._read_together(paths)) is not None
        ):
            return merged_df
        dfs = [
            self._read(group, fingerprints)
            for group in (groups.values() if len(groups) > 1 else self._split(paths))
        ]
        schema = reduce(self._merged, (df.schema for df in dfs))
        return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))

    def _read_together(self, paths: list[str]) -> DataFrame | None:
        """Read the files with one merged schema, or return ``None`` if their types conflict."""
        patterns = list(map(literal_pattern, paths))
        reader = self.spark.read.options(**_READER_DEFAULTS, mergeSchema=True)
        try:
            df = reader.load(patterns, self.landing.file_format, **self.landing.options)
        except Py4JJavaError as error:
            if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return None
        return df.withColumn(FILE_URI, df.metadataColumn("_metadata")["file_path"])

    def _split(self, paths: list[str]) -> list[list[str]]:
        """Split files that fingerprints cannot distinguish: by Parquet footer schema, or else in half by age."""
        groups = {}
        if self.landing.file_format == "parquet":
            with ThreadPoolExecutor(_FOOTER_READERS) as pool:
                groups = _group_paths(
                    paths,
                    pool.map(
                        lambda path: Location(self.spark, path).parquet_schema(), paths
                    ),
                )
        return (
            list(groups.values())
            if len(groups) > 1
            else [paths[: len(paths) // 2], paths[len(paths) // 2 :]]
        )

    def _merged(
        self, current_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        check_comparable(current_schema, incoming_schema, self.versioning.compared)
        return merge_schemas(current_schema, incoming_schema)

    def _with_folder_values(self, df: DataFrame, paths: list[str]) -> DataFrame:
        """Add a string column for each ``name=value`` partition folder that is neither dropped nor already a column."""
        root = Location(self.spark, self.folder).qualified()
        names = {
            name
            for path in paths
            for name in re.findall(r"/([^/=]+)=[^/]*(?=/)", path.removeprefix(root))
        }
        excluded_names = {
            name.lower() for name in (*df.columns, *self.landing.dropped_columns)
        }
        partition_cols = sorted(
            name for name in names if name.lower() not in excluded_names
        )
        return df.withColumns(
            {
                name: extract_partition_value(F.col(FILE_URI), name)
                for name in partition_cols
            }
        )


@dataclass(frozen=True)
class _LineSource(_FolderSource):
    """Streams text lines, so large files are split across tasks."""

    _broken_lines: list[tuple[Observation, DataFrame]] = field(default_factory=list)

    def stream(self) -> DataFrame | None:
        line = F.rtrim("value", F.lit("\r")).alias(LINE)
        split_start = F.col("_metadata.file_block_start").alias("_split_start")
        return self._watch("text", "value string", {"lineSep": "\n"}, line, split_start)

    def skipped_lines(self) -> int:
        if not self._broken_lines:
            return 0
        observation, decoded_df = self._broken_lines.pop()
        try:
            return observation.get["lines"]
        except Py4JJavaError:
            # Spark discards the observed metrics when it prunes an empty stage.
            return decoded_df.filter(F.col(MALFORMED)).count()

    def _inferred_columns(
        self, incoming_types: dict[str, DataType]
    ) -> list[LineColumn]:
        """Evolve the schema and return its columns, omitting unhinted all-null fields until their type is known."""
        schema_state = SavedState(self.spark, self.schema_path)
        hints = self.landing.hinted_types()
        stored_schema = StructType.fromJson(
            {"fields": schema_state.load().get("fields", [])}
        )
        string_overrides = {
            name: StringType()
            for name in self.versioning.order
            if name in incoming_types
        }
        schema = extend_schema(stored_schema, incoming_types | string_overrides)
        typed_keys = StructType(
            [
                f
                for f in stored_schema
                if f.dataType != NullType() and f.name in self.versioning.keys
            ]
        )
        check_comparable(
            typed_keys,
            StructType([schema[name] for name in typed_keys.names]),
            typed_keys.names - hints.keys(),
        )
        schema_state.save(fields=schema.jsonValue()["fields"])
        names = column_names(
            schema.names,
            preferred=hints,
            reserved=(FILE_NAME, FILE_URI, MALFORMED, "_fields"),
        )
        return [
            LineColumn(
                f.name,
                names[f.name],
                hints.get(f.name, to_storable_type(f.dataType)),
                f.name not in hints,
            )
            for f in schema
            if f.name in hints or f.dataType != NullType()
        ]

    def _kept(self, decoded_df: DataFrame) -> DataFrame:
        df = decoded_df if self.landing.schema else self._in_order(decoded_df)
        if self.landing.flag_malformed:
            return df
        observation = Observation()
        self._broken_lines[:] = [(observation, decoded_df)]
        observed_df = df.observe(observation, F.count_if(MALFORMED).alias("lines"))
        return observed_df.filter(~F.col(MALFORMED)).drop(MALFORMED)


class _JsonLineSource(_LineSource):
    def decode(self, batch_df: DataFrame) -> DataFrame | None:
        if self.landing.schema:
            col_specs = declared_columns(_columns(self.landing.schema))
        else:
            col_specs = self._inferred_columns(infer_json_fields(batch_df, F.col(LINE)))
        return (
            self._kept(decode_json(batch_df, col_specs, rescue=self.landing.rescue))
            if col_specs
            else None
        )


class _CsvLineSource(_LineSource):
    def decode(self, batch_df: DataFrame) -> DataFrame | None:
        # Directly after a file scan, these IDs follow line order. The files are scanned only here, and
        # header extraction skips materialized lines beyond each file's first split.
        lines_df = materialize(
            batch_df.withColumn(POSITION, F.monotonically_increasing_id())
        )
        headers_df = extract_csv_headers(lines_df.filter(F.col("_split_start") == 0))
        if self.landing.schema:
            col_specs = declared_columns(_columns(self.landing.schema))
        else:
            headers_df = materialize(headers_df)
            names_df = (
                headers_df.select(F.posexplode("names"))
                .groupBy("col")
                .agg(F.min("pos").alias("pos"))
            )
            ordered_fields = sorted(names_df.select("pos", "col").collect())
            col_specs = self._inferred_columns(
                {name: StringType() for _, name in ordered_fields}
            )
        return (
            self._kept(decode_csv(lines_df, headers_df, col_specs))
            if col_specs
            else None
        )


def _group_paths(
    paths: list[str], keys: Iterable[Hashable]
) -> dict[Hashable, list[str]]:
    groups = {}
    for path, key in zip(paths, keys):
        groups.setdefault(key, []).append(path)
    return groups


def _columns(ddl: str | None) -> StructType:
    return StructType.fromDDL(ddl) if ddl else StructType()
