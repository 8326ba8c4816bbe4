"""Tables in a PostgreSQL database, read and written by many tasks at once over JDBC.

Reads are cut into ranges of a column that hold about equally many rows, whatever the column's type and skew. Writes go to
a table of their own first and reach the target in one transaction, so readers never see half a load, and a load that is
repeated after a failure, or a task that wrote its rows twice, changes nothing more. The JDBC driver must be on Spark's class path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import TableSpec


def split_points_sql(table: str, column: str, parts: int) -> str:
    """The ``parts - 1`` values that cut the table into equally large ranges of ``column``, as one array of texts."""
    shares = ", ".join(str(i / parts) for i in range(1, parts))
    return f"SELECT CAST(percentile_disc(ARRAY[{shares}]) WITHIN GROUP (ORDER BY {column}) AS text[]) AS points FROM {table}"


def key_ranges(column: str, points: list[str | None]) -> list[str]:
    """Conditions on ``column``, of which every row meets exactly one; rows without a value meet the first."""
    cuts = ["'" + p.replace("'", "''") + "'" for p in dict.fromkeys(points) if p is not None]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def publish_sql(staging: str, table: str, spec: TableSpec, replace: bool) -> list[str]:
    """Statements of the transaction that moves ``staging`` into ``table``.

    Rows that a retried task wrote twice are taken once. When appending, rows whose key is stored already are left as they are;
    when replacing, two different rows with one key are an error, and the old rows stay.
    """
    columns = ", ".join(spec.column_names)
    insert = f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
    if replace:
        return [f"DELETE FROM {table}", insert, f"DROP TABLE {staging}"]
    return [f"{insert} ON CONFLICT ({spec.key}) DO NOTHING", f"DROP TABLE {staging}"]


def read_database_table(
    spark: SparkSession, url: str, table: str, spec: TableSpec, parts: int = 1, split_on: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """A table with its declared columns, read by ``parts`` tasks in ranges of ``split_on`` (the key unless given)."""
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000"} | (properties or {})
    column = split_on or spec.key
    points = []
    if parts > 1:
        points = spark.read.jdbc(url, f"({split_points_sql(table, column, parts)}) AS cuts", properties=options).first()["points"] or []
    rows = spark.read.jdbc(url, table, predicates=key_ranges(column, points), properties=options)
    return rows.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])


def write_database_table(rows: DataFrame, url: str, table: str, spec: TableSpec, replace: bool = False, properties: dict[str, str] | None = None) -> None:
    """Append ``rows`` to an existing table, or replace its rows, in one transaction; see :func:`publish_sql`."""
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    rows.select(*spec.column_names).write.jdbc(url, staging, mode="errorifexists", properties={"batchsize": "10000"} | (properties or {}))
    _in_one_transaction(rows.sparkSession, url, publish_sql(staging, table, spec, replace), properties or {})


def _in_one_transaction(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str]) -> None:
    settings = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    finally:
        # Closing without a commit rolls everything back.
        connection.close()
