"""Table sinks of the data mart.

* Monthly tables are partitioned by ``snapshot_date`` (the label store also by
  ``label_def``).  A write replaces only the partitions it holds rows for
  (dynamic partition overwrite), so rerunning one month leaves the others.
  Requested months that end up with no rows are emptied explicitly with a
  static ``INSERT OVERWRITE`` of that partition.
* Whole tables are replaced as a whole, even by an empty frame.

Before a partitioned write the rows are rebalanced by the partition columns:
adaptive execution then splits a month that holds an outsized share of rows
over several tasks and merges small months, so file sizes stay even.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Text is kept as received (a header, '"' escapes, no trimming); timestamps keep microseconds.
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                  .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return writer


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    ``rebalance=False`` saves the shuffle for rows that already lie by partition.
    """
    (_writer(df.hint("rebalance", *partition_cols) if rebalance else df, fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .save(path))


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` with ``df`` (an empty frame empties it)."""
    _writer(df, fmt).save(path)


def _sql_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partitions: Sequence[dict], fmt: str = "parquet") -> None:
    """Empty the given partitions, each a dict of partition column to value, of the table at ``path``.

    Runs a static ``INSERT OVERWRITE ... PARTITION`` with no rows through a
    short-lived external table over ``path``; dropping that table keeps the data.
    """
    if not partitions:
        return
    keys = list(partitions[0])
    data_cols = [f for f in schema.fields if f.name not in keys]
    name = f"loanlake_clear_{uuid.uuid4().hex[:12]}"
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, *(schema[k] for k in keys)])
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{path}'")
    try:
        select_list = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for values in partitions:
            spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in values.items())
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {select_list} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_months(df: DataFrame, path: str, schema: T.StructType, months: Sequence[dt.date], fmt: str = "parquet",
                 within: dict | None = None, rebalance: bool = True) -> None:
    """Write ``df`` by snapshot month and empty those of ``months`` it has no rows for.

    ``within`` names a partition above the months, such as one label definition,
    and its value in every row of ``df``; other partitions stay as they are.  A
    write replaces all files of the months it has rows for, so a month whose
    earlier file is still there got none: ``df`` is evaluated only once.
    """
    spark, fixed = df.sparkSession, within or {}
    partitions = [{**fixed, "snapshot_date": month} for month in months]
    earlier = [_any_file(spark, path, values) for values in partitions]
    write_partitioned(df, path, [*fixed, "snapshot_date"], fmt, rebalance)
    clear_partitions(spark, path, schema, [values for values, file in zip(partitions, earlier)
                                           if file and path_exists(spark, file)], fmt)


def _any_file(spark: SparkSession, path: str, partition: dict) -> str | None:
    """One data file of a partition, or None when it has none."""
    fs, folder = _file_system(spark, "/".join([path, *(f"{k}={v}" for k, v in partition.items())]))
    files = fs.listStatus(folder) if fs.exists(folder) else []
    return files[0].getPath().toString() if len(files) else None


def publish(df: DataFrame, path: str, version: str, partition_cols: Sequence[str] = ()) -> None:
    """Write ``df`` as a new version of the table at ``path``, then make it the current one.

    Earlier versions are left alone, so ``df`` may read them, and a stop at any
    point leaves the current version whole.
    """
    target = f"{path}/{version}"
    write_partitioned(df, target, partition_cols) if partition_cols else replace_table(df, target)
    write_text_file(df.sparkSession, f"{path}/_current", version)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The version of the table at ``path`` that was published last, if any."""
    return read_text_file(spark, f"{path}/_current")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table stored as several files."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a table, partitions included; hidden files and empty ones are left out."""
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    found, files = [], fs.listFiles(folder, True)
    while files.hasNext():
        status = files.next()
        file = status.getPath()
        if status.getLen() and not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting), e.g. a progress marker."""
    fs, p = _file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by this module with its declared schema and column order.

    Partition columns come back last from a partitioned folder; ``columns``
    restores the table's order.
    """
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*(columns or schema.fieldNames()))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`read_table`, but a table that got no rows yet is an empty one."""
    if path_exists(spark, path):
        return read_table(spark, path, schema, columns)
    return spark.createDataFrame([], schema).select(*(columns or schema.fieldNames()))
