"""Table storage: Parquet tables under a warehouse folder, grouped in layers (``raw``, ``star``).

Each layer is also a catalog database and each table an external Parquet table, so the tables
can be queried by name with SQL.  The files live in a shared folder, never on one machine's
local disk.

A replaced table is written to a new folder.  Readers find the current folders in the layer's
newest numbered list (``<layer>/_lists/<number>``), so any number of tables change together, at
the moment their list appears, and a failed write changes none.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.schemas import TableSpec


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their written tables and streaming checkpoints below it.  Raises when the session
    names none, because a machine-local fallback would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return configured.rstrip("/")


def default_warehouse_root(spark: SparkSession) -> str:
    return f"{shared_work_dir(spark)}/shoplens-warehouse"


class Warehouse:
    """Parquet tables below ``<root>/<layer>``, registered as ``<prefix>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "shoplens"):
        self.spark = spark
        self.root = (root or default_warehouse_root(spark)).rstrip("/")
        self.prefix = prefix
        self._own: set[str] = set()

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        """The current folder of a table."""
        _, folders = self._newest_list(layer)
        if table not in folders:
            raise FileNotFoundError(f"no table {table} in layer {layer} of {self.root}")
        return f"{self.root}/{layer}/{folders[table]}"

    def exists(self, layer: str, table: str) -> bool:
        return table in self._newest_list(layer)[1]

    def create_layer(self, layer: str, specs: list[TableSpec]) -> None:
        """Create the layer's database and its (empty) tables where they are absent."""
        _, folders = self._newest_list(layer)
        with self.replacing(layer) as put:
            for spec in specs:
                if spec.name not in folders:
                    put(self.spark.createDataFrame([], spec.schema), spec.name, spec)

    @contextmanager
    def replacing(self, layer: str) -> Iterator[Callable[..., DataFrame]]:
        """Replace several tables of a layer together.

        The block gets a function ``put(df, table, spec=None)`` that writes a table and returns it
        as stored.  Readers see the new tables when the block ends; an error in the block leaves
        all earlier tables current.  Folders that this object wrote go once they are replaced;
        those of earlier runs stay, for readers that still use them.
        """
        written: dict[str, str] = {}
        schemas = {}

        def put(df: DataFrame, table: str, spec: TableSpec | None = None) -> DataFrame:
            written[table] = f"{table}-{uuid.uuid4().hex}"
            schemas[table] = spec.schema if spec is not None else df.schema
            return self._store(df, f"{self.root}/{layer}/{written[table]}")

        try:
            yield put
            before = self._publish(layer, written)
        except BaseException:
            self._remove(f"{self.root}/{layer}/{folder}" for folder in written.values())
            raise
        for table, folder in written.items():
            self._register(layer, table, f"{self.root}/{layer}/{folder}", schemas[table])
        self._remove(f"{self.root}/{layer}/{before[table]}" for table in written if table in before)

    @contextmanager
    def staged(self, tables: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
        """``tables`` written once and read back; their files go when the block ends."""
        paths = {name: f"{self.root}/staging/{name}-{uuid.uuid4().hex}" for name in tables}
        try:
            yield {name: self._store(df, paths[name]) for name, df in tables.items()}
        finally:
            self._remove(paths.values())

    def replace(self, df: DataFrame, layer: str, table: str, spec: TableSpec | None = None) -> DataFrame:
        """Replace one table with ``df`` and return it as stored."""
        with self.replacing(layer) as put:
            return put(df, table, spec)

    def append(self, df: DataFrame, layer: str, table: str, spec: TableSpec | None = None) -> None:
        if self.exists(layer, table):
            df.write.mode("append").parquet(self.path(layer, table))
            self.spark.catalog.refreshByPath(self.path(layer, table))
        else:
            self.replace(df, layer, table, spec)

    def read(self, layer: str, table: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(layer, table))
        return df.select(*columns) if columns else df

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        self._own.add(path)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _remove(self, paths: Iterator[str]) -> None:
        for path in self._own.intersection(paths):
            fs, folder = self._file(path)
            fs.delete(folder, True)
            self._own.discard(path)

    def _file(self, path: str):
        """The file system of ``path``, and ``path`` as it knows it."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _newest_list(self, layer: str) -> tuple[int, dict[str, str]]:
        """Number and content (folder by table) of the layer's newest list; 0 and nothing at first."""
        fs, lists = self._file(f"{self.root}/{layer}/_lists")
        if not fs.exists(lists):
            return 0, {}
        newest = max((int(name) for f in fs.listStatus(lists) if (name := f.getPath().getName()).isdigit()), default=0)
        if not newest:
            return 0, {}
        stream = fs.open(self._file(f"{self.root}/{layer}/_lists/{newest}")[1])
        try:
            return newest, json.loads(stream.readUTF())
        finally:
            stream.close()

    def _publish(self, layer: str, written: dict[str, str]) -> dict[str, str]:
        """Make the written folders current in one step and return the list that held before."""
        number, before = self._newest_list(layer)
        if not written:
            return before
        fs, draft = self._file(f"{self.root}/{layer}/_lists/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.writeUTF(json.dumps(before | written))
        stream.close()
        if not fs.rename(draft, self._file(f"{self.root}/{layer}/_lists/{number + 1}")[1]):
            raise RuntimeError(f"another job replaced tables of layer {layer} at the same time")
        return before

    def _register(self, layer: str, table: str, path: str, schema: StructType) -> None:
        """Point the catalog's table at its current folder."""
        name = self.qualified(layer, table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
