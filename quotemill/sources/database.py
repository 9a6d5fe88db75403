"""Publish a table to a relational database over JDBC.

Spark's JDBC writer commits per task, so readers could see a partial write. The tasks therefore
write to a staging table, which is then merged into the target in a single database transaction.
The statements are standard SQL and require a database that supports ``MERGE``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from quotemill import schemas
from quotemill.schemas import TableSpec
from quotemill.session import is_local
from quotemill.sources.files import scratch_folder

SETTINGS_PREFIX = "spark.quotemill.jdbc."
MAX_TEXT_LENGTH = 4000

_SQL_TYPES = {
    schemas.TEXT: f"VARCHAR({MAX_TEXT_LENGTH})",
    schemas.SHORT: "SMALLINT",
    schemas.INT: "INTEGER",
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP: "TIMESTAMP",
}
# Serialize catalog access, since concurrent publishes could otherwise deadlock.
_CATALOG_LOCK = Lock()
_comma_join = ", ".join


class _StandardSql:
    """Builds the SQL statements that publish one table.

    ``types`` maps each target column to its SQL type, and ``values`` maps it to the expression
    that reads it from the staging table.
    """

    max_digits = 38

    def __init__(self, spec: TableSpec):
        self.spec = spec
        self.staging = f"staging_{uuid4().hex[:20]}"
        # Deduplicate, since a task lost right after its insert is retried and stages rows twice.
        self.source = f"(SELECT DISTINCT * FROM {self.staging})"
        self.key = list(spec.key)
        self.types = {
            name: self._type_of(dtype) for name, dtype in spec.columns.items()
        }
        self.staging_types = dict(self.types)
        self.values = {name: f"s.{name}" for name in spec.columns}

    def create_target(self) -> str:
        columns = [
            f"{n} {t}{' NOT NULL' if n in self.key else ''}"
            for n, t in self.types.items()
        ]
        return f"CREATE TABLE {self.spec.name} ({_comma_join(columns)}, PRIMARY KEY ({_comma_join(self.key)}))"

    def index_days(self) -> str:
        return f"CREATE INDEX {self.spec.name}_day ON {self.spec.name} ({self.spec.time_column})"

    def create_staging(self) -> str:
        return f"CREATE TABLE {self.staging} ({_comma_join(map(' '.join, self.staging_types.items()))})"

    def clear(self, day: date) -> str:
        return f"DELETE FROM {self.spec.name} WHERE {self.spec.time_column} = {{d '{day}'}}"

    def merge(self) -> str:
        merge_condition = " AND ".join(
            f"t.{name} = {self.values[name]}" for name in self.key
        )
        preserved = {*self.key, *self.spec.labels}
        updates = [
            f"{col} = {expr}"
            for col, expr in self.values.items()
            if col not in preserved
        ]
        return (
            f"MERGE INTO {self.spec.name} t USING {self.source} s ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {_comma_join(updates)} WHEN NOT MATCHED THEN "
            f"INSERT ({_comma_join(self.values)}) VALUES ({_comma_join(self.values.values())})"
        )

    def guarded(self, df: DataFrame) -> DataFrame:
        """Apply the table schema and add checks that raise if a value would be truncated."""
        checked_columns = {}
        for name, dtype in self.spec.columns.items():
            if dtype == schemas.TEXT:
                # Some databases measure length in UTF-16 code units, so a surrogate pair is two.
                is_too_large = (
                    F.length(F.encode(name, "UTF-16BE")) > 2 * MAX_TEXT_LENGTH
                )
            elif isinstance(dtype, DecimalType) and dtype.precision > self.max_digits:
                is_too_large = (
                    F.isnotnull(name) & F.col(name).try_cast(self.types[name]).isNull()
                )
            else:
                continue
            error = F.raise_error(
                f"{self.spec.name}.{name} does not fit {self.types[name]}"
            )
            checked_columns[name] = F.when(is_too_large, error).otherwise(F.col(name))
        return df.to(self.spec.schema).withColumns(checked_columns)

    def _type_of(self, dtype: DataType) -> str:
        if isinstance(dtype, DecimalType):
            return f"DECIMAL({min(dtype.precision, self.max_digits)}, {dtype.scale})"
        return _SQL_TYPES[dtype]


class _DerbySql(_StandardSql):
    """The Derby dialect, which has lower decimal precision and cannot merge from a subquery."""

    max_digits = 31

    def __init__(self, spec: TableSpec):
        super().__init__(spec)
        self.source = self.staging
        for name in (
            name for name, dtype in spec.columns.items() if dtype == schemas.TEXT
        ):
            if name in spec.key:
                # Derby ignores trailing spaces in comparisons, so add the length to the key.
                self.key.append(f"{name}_length")
                self.types[f"{name}_length"] = "INTEGER"
                self.values[f"{name}_length"] = f"LENGTH(s.{name})"
            else:
                # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
                self.staging_types[name] = "CLOB"
                self.values[name] = f"CAST(s.{name} AS {self.types[name]})"


@dataclass(frozen=True)
class Database:
    """A JDBC database.

    ``properties`` holds the credentials, and ``connections`` caps parallel connections per table.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a published table in parallel, with one partition per date range."""
        predicates = None
        if span := self.day_span(spec):
            num_days = (span[1] - span[0]).days + 1
            step = timedelta(days=math.ceil(num_days / self.connections))
            starts = [
                span[0] + timedelta(days=offset)
                for offset in range(0, num_days, step.days)
            ]
            col = spec.time_column
            predicates = [
                f"{col} >= {{d '{dt}'}} AND {col} < {{d '{dt + step}'}}"
                for dt in starts
            ]
        options = {**self.properties, "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=options
        )
        return df.to(spec.schema)

    def day_span(self, spec: TableSpec) -> tuple[date, date] | None:
        """Return the table's min and max dates, or ``None`` if it is missing or empty."""
        with _CATALOG_LOCK:
            if not self._has_table(spec.name):
                return None
        with self._transaction() as connection:
            query = f"SELECT MIN({spec.time_column}), MAX({spec.time_column}) FROM {spec.name}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            min_date = result_set.getString(1)
            max_date = result_set.getString(2)
        return (
            (date.fromisoformat(min_date), date.fromisoformat(max_date))
            if min_date
            else None
        )

    def publish(
        self, df: DataFrame, spec: TableSpec, replacing: Sequence[date] = ()
    ) -> int:
        """Delete the rows for the dates in ``replacing`` and upsert ``df``, in one transaction.

        Label columns are not updated. A value that does not fit its column fails the whole call.
        Returns the number of rows inserted or updated.
        """
        sql = (
            _DerbySql(spec)
            if self.url.startswith("jdbc:derby:")
            else _StandardSql(spec)
        )
        with _CATALOG_LOCK:
            if not self._has_table(spec.name):
                self._execute(sql.create_target(), sql.index_days())
            self._execute(sql.create_staging())
        try:
            options = {**self.properties, "numPartitions": str(self.connections)}
            sql.guarded(df).write.jdbc(self.url, sql.staging, "append", options)
            return self._execute(*map(sql.clear, replacing), sql.merge())
        finally:
            with _CATALOG_LOCK:
                self._execute(f"DROP TABLE {sql.staging}")

    def _has_table(self, name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the affected row count of the last one."""
        with self._transaction() as connection:
            jdbc_statement = connection.createStatement()
            return [jdbc_statement.executeLargeUpdate(sql) for sql in statements][-1]

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def configured_database(spark: SparkSession, allow_embedded: bool = False) -> Database:
    """Return the database set by ``spark.quotemill.jdbc.url``, ``.user`` and ``.password``.

    With ``allow_embedded``, a local session with no URL falls back to an empty Derby database in a
    scratch directory. Derby ships with Spark, opens no port and is visible to this process only.
    """
    settings = {
        name: value
        for name in ("url", "user", "password")
        if (value := spark.conf.get(SETTINGS_PREFIX + name, None))
    }
    if "url" in settings:
        return Database(spark, settings.pop("url"), settings)
    if not (allow_embedded and is_local(spark)):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    derby_dir = scratch_folder(spark, "derby").removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{derby_dir}/derby.log")
    return Database(spark, f"jdbc:derby:{derby_dir}/marts;create=true")
