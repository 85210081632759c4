"""Batch and streaming readers for warehouse tables stored in files or a catalog."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from datetime import datetime
from string import Template
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from armsize.functions.calendar import in_lookback
from armsize.functions.predicates import any_of
from armsize.settings import AnalysisWindow, Expression
from armsize.sources.arrivals import ArrivalIndex, ValidatedArrivalIndex
from armsize.sources.files import ListedTable, list_catalog_files, list_folder_files
from armsize.sources.schemas import (
    ARRIVAL_COLUMNS,
    SCHEMAS,
    TIME_COLUMNS,
    SchemaError,
    resolve_read_schema,
)
from armsize.storage.location import Location

# The event log is sampled by device: it contains all events for 1 in N devices.
EVENT_SAMPLE_FACTOR = 1000

# Subfolder of the source folder that holds the optional arrival index.
ARRIVALS_FOLDER = "arrivals"

_FILES_PER_BATCH = 10_000

# An explicit null marker distinguishes quoted empty strings from missing fields.
_CSV_OPTIONS = {"header": True, "nullValue": r"\N"}


def read_table(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or CSV files (with a header) using the declared schema of ``table``."""
    options = _CSV_OPTIONS if file_format == "csv" else {}
    raw_df = spark.read.load(path, file_format, **options)
    schema = resolve_read_schema(table, raw_df.schema, path)
    # Loading a table lists all of its files, so reload only if a column type must change.
    if schema == raw_df.schema:
        return raw_df
    return spark.read.load(path, file_format, schema, **options)


def read_stream(
    spark: SparkSession, table: str, path: str, **options: object
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``.

    ``options`` are passed to Spark's file source and can override the micro-batch size limit.
    """
    location = Location(spark, path)
    if location.holds_data():
        resolve_read_schema(table, spark.read.parquet(path).schema, path)
    if location.is_file():
        # The file source accepts a folder or a glob pattern, but not a single file path.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    limit = (
        {}
        if "maxBytesPerTrigger" in options
        else {"maxFilesPerTrigger": _FILES_PER_BATCH}
    )
    # By default, Spark skips files modified more than a week before the newest file.
    options = {"maxFileAge": "36500d", **limit, **options}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


class Sources:
    """The source tables for a run, each loaded and validated on first use.

    ``event_sample_factor`` scales device counts derived from the sampled event log. Pass 1 for an
    unsampled log. ``list_files`` returns a table's file listing (see :mod:`armsize.sources.files`);
    without it, arrival dates are never pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        event_sample_factor: float = EVENT_SAMPLE_FACTOR,
        list_files: Callable[[str], DataFrame | None] = lambda table: None,
    ) -> None:
        self.spark = spark
        self.event_sample_factor = event_sample_factor
        self._open_table = open_table
        self._list_files = list_files
        self._tables: dict[str, DataFrame] = {}
        self._filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()
        self._arrivals: ArrivalIndex | None = None
        self._records: dict[str, ValidatedArrivalIndex] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        event_sample_factor: float = EVENT_SAMPLE_FACTOR,
    ) -> Sources:
        """Create sources from the files or folders at ``<folder>/<table>.<file_format>``.

        Uses the arrival index at ``<folder>/arrivals`` if it exists.
        """

        def open_table(table: str) -> DataFrame:
            return read_table(
                spark, table, f"{folder}/{table}.{file_format}", file_format
            )

        def list_files(table: str) -> DataFrame:
            return list_folder_files(spark, f"{folder}/{table}.{file_format}")

        sources = cls(spark, open_table, event_sample_factor, list_files)
        return sources.indexed(f"{folder}/{ARRIVALS_FOLDER}")

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        event_sample_factor: float = EVENT_SAMPLE_FACTOR,
    ) -> Sources:
        """Create sources from the tables or views named ``<namespace>.<table>``.

        Use a JDBC catalog to read from a remote warehouse.
        """

        def open_table(table: str) -> DataFrame:
            return _cast_to_schema(
                table, spark.table(f"{namespace}.{table}"), namespace
            )

        def list_files(table: str) -> DataFrame | None:
            return list_catalog_files(spark, f"{namespace}.{table}")

        return cls(spark, open_table, event_sample_factor, list_files)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        event_sample_factor: float = EVENT_SAMPLE_FACTOR,
        **frames: DataFrame,
    ) -> Sources:
        """Create sources from existing DataFrames, keyed by table name."""

        def open_table(table: str) -> DataFrame:
            if table not in frames:
                raise SchemaError(f"the table {table} is needed but was not given")
            return _cast_to_schema(table, frames[table], "given by the caller")

        return cls(spark, open_table, event_sample_factor)

    def filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Sources:
        """Return a copy that applies ``filter_fn`` to each table when it is accessed."""
        filtered_sources = copy(self)
        filtered_sources._filters = (*self._filters, filter_fn)
        return filtered_sources

    def indexed(self, path: str) -> Sources:
        """Return a copy that prunes lookback scans using the arrival index at ``path``."""
        indexed_sources = copy(self)
        indexed_sources._arrivals, indexed_sources._records = (
            ArrivalIndex(self.spark, path),
            {},
        )
        return indexed_sources

    def index_arrivals(self, path: str) -> ArrivalIndex:
        """Create or refresh the arrival index for the four activity tables."""
        index = ArrivalIndex(self.spark, path)
        for name in TIME_COLUMNS:
            index.refresh(name, self.listed(name))
        return index

    def listed(self, name: str) -> ListedTable:
        """Reload the unfiltered table with its file listing, for jobs that track what they read."""
        return ListedTable(self._list_files(name), self._open_table(name))

    def lookback(self, name: str, *windows: AnalysisWindow) -> DataFrame:
        """Return the rows in any lookback window, pruning arrival dates known to have no matches.

        The index is validated against a table's files only on the first call for that table.
        Create a new ``Sources`` for each run to pick up newly arrived data.
        """
        df = self.table(name).where(
            any_of(in_lookback(TIME_COLUMNS[name], w) for w in windows)
        )
        if self._arrivals is None:
            return df
        if name not in self._records:
            self._records[name] = self._arrivals.check(
                name, lambda: self._list_files(name)
            )
        skip_dates = self._records[name].skippable(*windows)
        arrival = col(ARRIVAL_COLUMNS[name])
        return (
            df.where(arrival.isNull() | ~arrival.isin(skip_dates)) if skip_dates else df
        )

    def table(self, name: str) -> DataFrame:
        df = self._whole(name)
        for filter_fn in self._filters:
            df = filter_fn(df)
        return df

    def _whole(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    @property
    def daily(self) -> DataFrame:
        return self.table("device_daily")

    @property
    def hourly(self) -> DataFrame:
        return self.table("activity_hourly")

    @property
    def events(self) -> DataFrame:
        return self.table("event_log")

    @property
    def revenue(self) -> DataFrame:
        return self.table("revenue_daily")

    @property
    def requests(self) -> DataFrame:
        return self.table("plan_requests")

    @property
    def designs(self) -> DataFrame:
        return self.table("test_designs")

    def expression(self, sql: str, as_of: datetime) -> Expression:
        """Build a filter value from a user-supplied SQL template.

        ``$as_of`` is replaced with the run timestamp and ``$<table>`` with a view of that source.
        """
        template = Template(sql)
        substitutions = {"as_of": f"TIMESTAMP_NTZ '{as_of}'"}
        for table in SCHEMAS.keys() & template.get_identifiers():
            substitutions[table] = f"{table}_{uuid4().hex}"
            self.table(table).createTempView(substitutions[table])
        return Expression(template.safe_substitute(substitutions))


def _cast_to_schema(table: str, df: DataFrame, origin: str) -> DataFrame:
    schema = resolve_read_schema(table, df.schema, origin)
    return df.select(*[col(f"`{field.name}`").cast(field.dataType) for field in schema])
