"""Landing CSV files: headed, UTF-8, one entity per file or folder of part files.

Reading never infers types: every field is read as text, columns are matched by their header
name (so their order in the file does not matter) and then conformed to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import TableSpec
from shoplens.sources.conform import conform_schema

BOM = "﻿"

# Written timestamps keep microseconds; the reader also accepts bare dates and shorter fractions.
TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Rows of one exported file, which a single task reads back.
EXPORT_FILE_ROWS = 1_000_000


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec, exported: bool = False) -> DataFrame:
    """Read a headed CSV file or folder as text columns named by the declared schema.

    Landing files have one row a line, so Spark splits large ones among tasks, and empty fields
    are NULL.  ``exported`` is for folders of :func:`write_csv`: fields may hold line breaks, and
    quoted empty text stays apart from NULL.

    Raises ``FileNotFoundError`` naming the path when it is missing, and ``ValueError`` when a
    declared column is absent from the header.
    """
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"landing file not found: {path}")
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", exported)
        .option("encoding", "UTF-8")
        .option("nullValue", "\0" if exported else "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    renamed = {c: c.lstrip(BOM).strip() for c in raw.columns}
    raw = raw.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})
    missing = [c for c in spec.column_names if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    return raw.select(*[F.col(c).cast("string") for c in spec.column_names])


def read_csv(spark: SparkSession, path: str, spec: TableSpec, exported: bool = False) -> DataFrame:
    """Read an entity's CSV into its declared types (values that do not conform are NULL here;
    :func:`conform_schema` reports them); see :func:`read_csv_text` for ``exported``."""
    good, _ = conform_schema(read_csv_text(spark, path, spec, exported), spec)
    return good


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV folder, replacing an earlier one; NULL is an empty field,
    empty text a quoted one."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", EXPORT_FILE_ROWS)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_WRITE_FORMAT)
        .option("timestampFormat", TIMESTAMP_WRITE_FORMAT)
        .csv(path)
    )
