"""Read and overwrite tables in the session catalog.

An overwrite writes to a new directory and then updates the table location. Readers therefore see either
the old rows or the new ones, and a job can read the table it overwrites. Partitioned tables are switched
one partition at a time; rerunning an interrupted job completes the switch. Each version is recorded in the
table's ``manifest`` and stays readable until it is expired through ``jobs.retention``.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, expr, lit, nullif, to_json
from pyspark.sql.types import StructType

from loadcheck.functions.names import validate_table_name, column, quoted
from loadcheck.runtime import side_by_side
from loadcheck.sources import storage
from loadcheck.sources.manifest import Manifest, Snapshot, Version

log = logging.getLogger(__name__)

# Catalogs scale poorly beyond this limit, and the driver handles one entry per partition.
MAX_PARTITIONS = 200_000

# Location of a table overwritten by this module: version root, run ID and unique suffix.
_VERSION_DIR_PATTERN = re.compile("(?P<home>.+)/(?P<run_id>[^/]+)-[0-9a-f]{32}")
# Placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500
_DERIVED_COLUMNS_PROPERTY = "loadcheck.derived_columns"

# Partition column values, as strings.
Partition = tuple[str | None, ...]
PartitionFilter = Callable[[DataFrame], DataFrame]
# Partition column names, or a mapping from each name to its SQL expression (None for an existing column).
Partitioning = Sequence[str] | Mapping[str, str | None]


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table."""

    location: str | None
    properties: dict[str, str]
    partition_columns: list[str]
    is_external: bool
    is_unbucketed_parquet: bool

    @property
    def partitioning(self) -> dict[str, str | None]:
        """Mapping from each partition column to its SQL expression, or ``None`` if it is not derived."""
        derived = json.loads(self.properties.get(_DERIVED_COLUMNS_PROPERTY, "{}"))
        return {name: derived.get(name) for name in self.partition_columns}

    @property
    def progress_properties(self) -> list[str]:
        """Keys of the table properties that jobs use to track load progress."""
        return sorted(
            key
            for key in self.properties
            if key.startswith("loadcheck.") and key != _DERIVED_COLUMNS_PROPERTY
        )

    @property
    def has_switchable_partitions(self) -> bool:
        """Whether partitions can be replaced individually. Dropping one from a managed table would delete its files."""
        return (
            bool(self.partition_columns)
            and self.is_external
            and self.is_unbucketed_parquet
        )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by name, optionally qualified as ``database.table``."""
    return spark.read.table(name)


def read_partitions_for_keys(keys: DataFrame, name: str) -> DataFrame:
    """Read only the table partitions that can contain rows matching ``keys``.

    A partition column is used for pruning if it is a key column or is derived only from key columns.
    If there is no such column, the whole table is read.
    """
    spark = keys.sparkSession
    key_columns = {col_name.lower() for col_name in keys.columns}
    partitioning = require_table(spark, name).partitioning
    df = read_table(spark, name)
    prunable = {
        col_name: sql
        for col_name, sql in partitioning.items()
        if _get_referenced_columns(spark, sql or quoted(col_name)) <= key_columns
    }
    if not prunable:
        return df
    key_schema = df.select(*map(column, keys.columns)).schema
    typed_keys = keys.select(
        *(
            column(field.name).cast(field.dataType).alias(field.name)
            for field in key_schema
        )
    )
    return df.filter(
        _get_partitions_and_filter(
            with_partition_columns(typed_keys, prunable), list(prunable)
        )[1]
    )


def describe_table(spark: SparkSession, name: str) -> TableInfo | None:
    """Return a table's catalog metadata, or ``None`` if it does not exist."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    metadata = json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON"
        ).collect()[0][0]
    )
    properties = metadata.get("table_properties", {})
    # Spark SQL redacts values containing words such as "url" or "token", even in a directory name.
    redacted_keys = [
        key for key, value in properties.items() if value.endswith("(redacted)")
    ]
    return TableInfo(
        location=metadata.get("location"),
        properties=properties
        | {key: _get_table_property(spark, name, key) for key in redacted_keys},
        partition_columns=metadata.get("partition_columns", []),
        is_external=metadata.get("type") == "EXTERNAL",
        is_unbucketed_parquet=metadata.get("provider") == "parquet"
        and "num_buckets" not in metadata,
    )


def recover_and_describe_table(spark: SparkSession, name: str) -> TableInfo | None:
    """Describe a table before a write, first completing any interrupted layout change."""
    info = describe_table(spark, name)
    if info is None and spark.catalog.tableExists(
        quote_identifier(_staging_table_name(name))
    ):
        _rename(spark, _staging_table_name(name), name)
        return describe_table(spark, name)
    return info


def require_table(spark: SparkSession, name: str) -> TableInfo:
    """Like ``recover_and_describe_table``, but raise ``ValueError`` if the table does not exist."""
    if (info := recover_and_describe_table(spark, name)) is None:
        raise ValueError(f"table {name} does not exist")
    return info


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    partition_by: Collection[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register existing Parquet files as an external table without copying them."""
    columns_clause = f"({format_columns_ddl(schema)})" if schema else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    table_clauses = f"LOCATION {quote_location(spark, location)} {format_properties_ddl(properties)}"
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} {columns_clause} USING parquet {partition_clause} {table_clauses}"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_identifier(name)} RECOVER PARTITIONS")


def with_partition_columns(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add the derived partition columns."""
    derived = _get_derived_columns(partitioning)
    return (
        rows.withColumns({name: expr(sql) for name, sql in derived.items()})
        if derived
        else rows
    )


def overwrite_table(
    rows: DataFrame,
    name: str,
    location: str | None = None,
    run_id: str = "v",
    partition_by: Partitioning | None = None,
) -> Version:
    """Overwrite a table with ``rows``, creating it if it does not exist.

    Table properties are preserved, as is the partitioning unless ``partition_by`` overrides it. Bucketed or
    non-Parquet tables are rejected if external, since their layout would be lost, and kept as a backup if managed.
    Versions are stored in subdirectories of ``location``, which defaults to the current version root or,
    if there is none, a directory under the table's database.
    Use ``get_last_overwrite_run_id`` afterwards to check whether run ``run_id`` switched the table location.
    """
    spark = rows.sparkSession
    old = recover_and_describe_table(spark, name)
    if old and old.is_external and not old.is_unbucketed_parquet:
        raise ValueError(
            f"{name} is bucketed or not Parquet, which an overwrite would not keep; drop it first"
        )
    partitioning = (
        (old.partitioning if old else []) if partition_by is None else partition_by
    )
    rows, partition_columns = with_partition_columns(rows, partitioning), list(
        partitioning
    )

    def commit(folder: str) -> None:
        if not (old and _has_layout(spark, name, old, rows, partitioning)):
            _recreate_table(spark, name, old, folder, rows.schema, partitioning)
            return
        if partition_columns:
            _switch_partitions(
                spark,
                name,
                partition_columns,
                _discover_partitions(spark, folder, partition_columns),
            )
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} SET LOCATION {quote_location(spark, folder)}"
        )

    return _write_version(
        rows,
        name,
        old,
        location or get_version_root(spark, name, old),
        run_id,
        partition_columns,
        commit,
    )


def replace_partitions(
    name: str,
    changed_rows: DataFrame,
    build_replacement: Callable[[PartitionFilter], DataFrame],
    run_id: str = "v",
    partition_by: Partitioning | None = None,
    location: str | None = None,
) -> Version:
    """Overwrite the partitions that ``changed_rows`` belong to, leaving the others untouched.

    ``build_replacement`` returns the new contents of those partitions. It receives a function that filters any
    DataFrame with the partition columns down to them. Unpartitioned and managed tables are overwritten in full,
    and adopt ``partition_by``, if given, to make later updates cheaper.
    """
    spark = changed_rows.sparkSession
    old = require_table(spark, name)
    if not old.has_switchable_partitions:
        return overwrite_table(
            build_replacement(lambda rows: rows), name, location, run_id, partition_by
        )
    partition_columns = old.partition_columns
    replaced, is_replaced = _get_partitions_and_filter(changed_rows, partition_columns)
    rows = build_replacement(lambda rows: rows.filter(is_replaced))

    def commit(folder: str) -> None:
        _switch_partitions(
            spark,
            name,
            partition_columns,
            _discover_partitions(spark, folder, partition_columns),
            replaced,
        )

    return _write_version(
        rows,
        name,
        old,
        location or get_version_root(spark, name, old),
        run_id,
        partition_columns,
        commit,
    )


def show_snapshot(spark: SparkSession, name: str, snapshot: Snapshot) -> None:
    """Point a table at a snapshot's files, restoring the snapshot's schema and partitioning."""
    old = require_table(spark, name)
    partition_columns = snapshot.partition_columns
    partitioning = {
        col_name: snapshot.derived.get(col_name) for col_name in partition_columns
    }
    df = snapshot.read(spark)
    df = df.select(*map(column, StructType.fromJson(snapshot.schema).names))
    partitions = {
        tuple(values): location for location, values in snapshot.partitions.items()
    }
    if not _has_layout(spark, name, old, df, partitioning):
        _recreate_table(
            spark, name, old, snapshot.location, df.schema, partitioning, partitions
        )
        return
    if partition_columns:
        _switch_partitions(spark, name, partition_columns, partitions)
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} SET LOCATION {quote_location(spark, snapshot.location)}"
    )


def recreate_dropped_partitions(rows: DataFrame, name: str) -> None:
    """Recreate, in empty directories, any dropped partitions that ``rows`` are about to be appended to.

    Otherwise Spark would write next to the files retained for earlier versions, making deleted rows reappear.
    """
    spark = rows.sparkSession
    info = require_table(spark, name)
    if not info.has_switchable_partitions:
        return
    partition_columns = info.partition_columns
    on_disk = _discover_partitions(spark, info.location, partition_columns)
    if not (
        dropped := on_disk.keys()
        - get_partition_locations(spark, name, partition_columns).keys()
    ):
        return
    to_recreate = dropped & set(
        map(
            tuple,
            collect_partitions(
                rows.select(*partition_value_exprs(partition_columns)).distinct()
            ),
        )
    )
    folder = storage.new_dir_path(get_version_root(spark, name, info), "append")
    with open_manifest(spark, name).running_load(folder):
        new_locations = {
            partition: "/".join(
                [folder, *on_disk[partition].split("/")[-len(partition_columns) :]]
            )
            for partition in to_recreate
        }
        _switch_partitions(spark, name, partition_columns, new_locations, replaced=())


def partition_value_exprs(partition_by: Collection[str]) -> list[Column]:
    """Cast partition columns to strings, treating empty strings as null to match partition directories."""
    return [
        nullif(column(name).cast("string"), lit("")).alias(name)
        for name in partition_by
    ]


def collect_partitions(partitions_df: DataFrame) -> list:
    """Collect one row per partition to the driver, raising ``ValueError`` if ``MAX_PARTITIONS`` is exceeded."""
    rows = partitions_df.limit(MAX_PARTITIONS + 1).coalesce(1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(
            f"the rows fall into more than {MAX_PARTITIONS:,} partitions; choose coarser ones"
        )
    return rows


def get_partition_locations(
    spark: SparkSession, name: str, partition_by: Sequence[str]
) -> dict[Partition, str]:
    """Fetch all partition locations in one catalog call; SQL would need one statement per partition."""
    catalog, table = _get_catalog_and_identifier(spark, name)
    partition_iter = catalog.listPartitions(
        table, getattr(spark._jvm, "scala.Option").empty()
    ).iterator()
    locations = {}
    while partition_iter.hasNext():
        partition = partition_iter.next()
        values = map(partition.spec().apply, partition_by)
        locations[_decode_null_partition_values(values)] = unquote(
            partition.location().toString()
        ).rstrip("/")
    return locations


def open_manifest(spark: SparkSession, name: str) -> Manifest:
    """Open a table's version manifest."""
    return Manifest(spark, default_location(spark, name, "versions"))


def capture_snapshot(
    spark: SparkSession, name: str, info: TableInfo | None = None
) -> Snapshot:
    """Capture a table's current schema, partitioning and data locations."""
    info = info or require_table(spark, name)
    partition_columns = info.partition_columns
    locations = (
        get_partition_locations(spark, name, partition_columns)
        if partition_columns
        else {}
    )
    partitions = {location: list(values) for values, location in locations.items()}
    schema = read_table(spark, quote_identifier(name)).schema
    return Snapshot(
        schema.jsonValue(),
        info.location,
        partition_columns,
        partitions,
        _get_derived_columns(info.partitioning),
    )


def record_current_version(spark: SparkSession, name: str) -> None:
    """Record a table's current version before batches are dropped, so retention can delete their files later."""
    open_manifest(spark, name).record(capture_snapshot(spark, name))


def get_version_root(spark: SparkSession, name: str, info: TableInfo | None) -> str:
    """Return the parent directory for a table's next version."""
    return _get_version_path_part(info, "home") or default_location(spark, name)


def list_superseded_dirs(spark: SparkSession, name: str) -> list[str]:
    """List unreferenced directories under a table's version root: old versions, old batches and failed writes.

    They can be deleted once no job is writing the table and no reader is still using an earlier version,
    provided that no other table stores its versions in the same ``location``.
    """
    if (info := describe_table(spark, name)) is None:
        return []
    snapshot = capture_snapshot(spark, name, info)
    in_use = {
        segment
        for location in [snapshot.location, *snapshot.partitions]
        for segment in location.split("/")
    }
    folders = storage.find(spark, get_version_root(spark, name, info), "*")
    return [
        path
        for path in folders
        if _VERSION_DIR_PATTERN.fullmatch(path)
        and storage.base_name(path) not in in_use
    ]


def get_last_overwrite_run_id(spark: SparkSession, name: str) -> str | None:
    """Return the ``run_id`` of the overwrite that set the table's current location, if any."""
    return _get_version_path_part(describe_table(spark, name), "run_id")


def add_column(spark: SparkSession, name: str, definition: str) -> None:
    """Add a column from a DDL definition such as ``"note string"``. It is null for existing rows."""
    spark.sql(f"ALTER TABLE {quote_identifier(name)} ADD COLUMNS ({definition})")


def set_property(spark: SparkSession, name: str, key: str, value: str | None) -> None:
    """Set a table property, or remove it if ``value`` is ``None``."""
    if value is None:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} UNSET TBLPROPERTIES IF EXISTS ({quote_literal(key)})"
        )
    else:
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} SET TBLPROPERTIES ({quote_literal(key)} = {quote_literal(value)})"
        )


def default_location(spark: SparkSession, name: str, kind: str = "data") -> str:
    """Return a table's data or metadata directory, separate from the managed location the catalog would delete."""
    database, _, table = validate_table_name(name).rpartition(".")
    database_uri = spark.catalog.getDatabase(
        quote_identifier(database or spark.catalog.currentDatabase())
    ).locationUri
    return f"{unquote(database_uri).rstrip('/')}/{table.lower()}.{kind}"


def quote_identifier(name: str) -> str:
    """Quote a table or database name for use in SQL."""
    return ".".join(quoted(part) for part in validate_table_name(name).split("."))


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_location(spark: SparkSession, folder: str) -> str:
    """Quote a path for use in SQL, making it absolute because the catalog resolves relative paths differently."""
    return quote_literal(
        folder
        if folder.startswith("/") or ":/" in folder
        else storage.qualify_path(spark, folder)
    )


def format_properties_ddl(properties: Mapping[str, str] | None) -> str:
    """Format the TBLPROPERTIES clause of a CREATE statement."""
    pairs = ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in (properties or {}).items()
    )
    return f"TBLPROPERTIES ({pairs})" if pairs else ""


def format_columns_ddl(schema: StructType) -> str:
    """Format a schema as DDL for CREATE TABLE. Parquet columns are always nullable."""
    return schema.toNullable().toDDL()


def _get_catalog_and_identifier(spark: SparkSession, name: str) -> tuple:
    state = spark._jsparkSession.sessionState()
    return state.catalog(), state.sqlParser().parseTableIdentifier(
        quote_identifier(".".join(name.split(".")[-2:]))
    )


def _get_table_property(spark: SparkSession, name: str, key: str) -> str:
    catalog, table = _get_catalog_and_identifier(spark, name)
    return catalog.getTableMetadata(table).properties().apply(key)


def _get_version_path_part(info: TableInfo | None, part: str) -> str | None:
    match = (
        _VERSION_DIR_PATTERN.fullmatch(info.location)
        if info and info.location
        else None
    )
    return match[part] if match else None


def _get_derived_columns(partitioning: Partitioning) -> dict[str, str]:
    return (
        {name: sql for name, sql in partitioning.items() if sql}
        if isinstance(partitioning, Mapping)
        else {}
    )


def _get_referenced_columns(spark: SparkSession, sql: str) -> set[str]:
    """Return the lowercase names of the columns referenced by a SQL expression."""
    references = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseExpression(sql)
        .references()
        .iterator()
    )
    names = set()
    while references.hasNext():
        names.add(references.next().nameParts().head().lower())
    return names


def _get_partitions_and_filter(
    rows: DataFrame, names: Sequence[str]
) -> tuple[set[Partition], Column]:
    """Return the partitions that ``rows`` belong to and a matching predicate for partition pruning."""
    partition_json = to_json(array(*partition_value_exprs(names)))
    json_keys = [
        row[0] for row in collect_partitions(rows.select(partition_json).distinct())
    ]
    return {tuple(json.loads(key)) for key in json_keys}, partition_json.isin(json_keys)


def _has_layout(
    spark: SparkSession,
    name: str,
    old: TableInfo,
    rows: DataFrame,
    partitioning: Partitioning,
) -> bool:
    """Check whether the table's format, partitioning and schema allow switching to ``rows`` without recreating it."""
    types = dict(rows.dtypes)
    partition_columns = list(partitioning)
    expected_dtypes = [
        (col_name, types[col_name])
        for col_name in [*rows.drop(*partition_columns).columns, *partition_columns]
    ]
    is_switchable = (
        old.has_switchable_partitions
        if partition_columns
        else old.is_unbucketed_parquet
    )
    partitioning_matches = (
        old.partition_columns,
        _get_derived_columns(old.partitioning),
    ) == (partition_columns, _get_derived_columns(partitioning))
    return (
        is_switchable
        and partitioning_matches
        and read_table(spark, quote_identifier(name)).dtypes == expected_dtypes
    )


def _write_version(
    rows: DataFrame,
    name: str,
    old: TableInfo | None,
    version_root: str,
    run_id: str,
    partition_by: Sequence[str],
    commit: Callable[[str], None],
) -> Version:
    """Write rows to a new directory, publish it with ``commit``, and record snapshots before and after."""
    spark = rows.sparkSession
    observation = Observation()
    manifest = open_manifest(spark, name)
    folder = storage.new_dir_path(version_root, run_id)
    if old and old.is_unbucketed_parquet:
        manifest.record(capture_snapshot(spark, name, old))
    with manifest.running_load(folder):
        rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_by
        ).parquet(folder)
        if manifest.is_given_up(folder):
            raise RuntimeError(
                f"an expiry took the load of {name} for abandoned; start it again"
            )
        commit(folder)
        return manifest.record(
            capture_snapshot(spark, name), run_id, observation.get["rows"]
        )


def _recreate_table(
    spark: SparkSession,
    name: str,
    old: TableInfo | None,
    folder: str,
    schema: StructType,
    partitioning: Partitioning,
    partitions: Mapping[Partition, str] | None = None,
) -> None:
    """Recreate a table with a new layout, fully staging it so ``recover_and_describe_table`` can resume the swap.

    Partitions are discovered in ``folder`` unless their locations are given.
    """
    properties = {
        key: value
        for key, value in (old.properties if old else {}).items()
        if key != _DERIVED_COLUMNS_PROPERTY
    }
    if derived := _get_derived_columns(partitioning):
        properties[_DERIVED_COLUMNS_PROPERTY] = json.dumps(derived)
    if old is None and not partitioning:
        register_table(spark, name, folder, schema)
        return
    staging_table = _staging_table_name(name)
    if stale_info := describe_table(spark, staging_table):
        _detach_table(spark, staging_table, stale_info)
    temp_table = f"{staging_table}_{uuid.uuid4().hex[:8]}"
    register_table(spark, temp_table, folder, schema, partitioning, properties)
    if partitioning and partitions is not None:
        _switch_partitions(spark, temp_table, list(partitioning), partitions)
    _rename(spark, temp_table, staging_table)
    if old is not None:
        _detach_table(spark, name, old)
    _rename(spark, staging_table, name)


def _switch_partitions(
    spark: SparkSession,
    name: str,
    names: Sequence[str],
    locations: Mapping[Partition, str],
    replaced: Collection[Partition] | None = None,
) -> None:
    """Point partitions at ``locations`` and drop any in ``replaced`` (default: all) that have no entry there."""

    def format_spec(partition: Partition) -> str:
        values = (
            "null" if value is None else quote_literal(value) for value in partition
        )
        return f"PARTITION ({', '.join(f'{quoted(key)} = {value}' for key, value in zip(names, values))})"

    def batch_clauses(action: str, separator: str, clauses: list[str]) -> list[str]:
        starts = range(0, len(clauses), _PARTITIONS_PER_STATEMENT)
        return [
            f"{action} {separator.join(clauses[start : start + _PARTITIONS_PER_STATEMENT])}"
            for start in starts
        ]

    location_clauses = {
        part: f"LOCATION {quote_literal(path)}" for part, path in locations.items()
    }
    existing = get_partition_locations(spark, name, names)
    table = quote_identifier(name)
    replaced = existing if replaced is None else replaced
    add_ddl = batch_clauses(
        "ADD",
        " ",
        [
            f"{format_spec(part)} {location_clauses[part]}"
            for part in location_clauses
            if part not in existing
        ],
    )
    relocate_ddl = [
        f"{format_spec(part)} SET {location_clauses[part]}"
        for part, path in existing.items()
        if locations.get(part, path) != path
    ]
    drop_ddl = batch_clauses(
        "DROP",
        ", ",
        [
            format_spec(part)
            for part in existing
            if part in replaced and part not in location_clauses
        ],
    )
    for changes in (add_ddl, relocate_ddl, drop_ddl):
        side_by_side(
            spark, lambda change: spark.sql(f"ALTER TABLE {table} {change}"), changes
        )
    spark.catalog.refreshTable(table)


def _discover_partitions(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[Partition, str]:
    paths = storage.find(spark, folder, "/".join(["*=*"] * len(names)))
    return {_parse_partition(path.split("/")[-len(names) :]): path for path in paths}


def _parse_partition(steps: Sequence[str]) -> Partition:
    return _decode_null_partition_values(
        unquote(segment.partition("=")[2]) for segment in steps
    )


def _decode_null_partition_values(values: Iterable[str]) -> Partition:
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _staging_table_name(name: str) -> str:
    return f"{name}_pending_switch"


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} RENAME TO {quote_identifier(new_name)}"
    )


def _detach_table(spark: SparkSession, name: str, old: TableInfo) -> None:
    """Release a table's name but keep its files. A managed table is renamed, since dropping it would delete them."""
    if old.is_external:
        spark.sql(f"DROP TABLE {quote_identifier(name)}")
        return
    backup_name = f"{name}_replaced_{uuid.uuid4().hex[:8]}"
    _rename(spark, name, backup_name)
    log.warning(
        "%s had another layout; its earlier contents are kept as %s", name, backup_name
    )
