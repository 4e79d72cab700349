"""Readers for the raw feeds, always with a declared schema.

Parquet extracts are read with the schema of :mod:`loanlake.schemas`; CSV
extracts are read as text by header name (a CSV schema would bind by
position) with ``"`` as the escape character, so quoted fields written by
other tools survive, surrounding spaces and line breaks kept as received, and
then typed with NULL for text that does not parse.  Records may span lines, so a
CSV file is read by one task; large feeds should come in several files, each with
its own header line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake import schemas
from loanlake.sources.storage import data_files, is_folder

LEDGER_TABLE = "lms_loan_daily"
ATTRIBUTES_TABLE = "features_attributes"
FINANCIALS_TABLE = "features_financials"
LABEL_DEFINITIONS_TABLE = "label_definitions"

#: Session setting with the format of the raw tables: ``parquet`` (the default) or ``csv``.
SOURCE_FORMAT_CONF = "spark.loanlake.source.format"


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def source_format(spark: SparkSession) -> str:
    return spark.conf.get(SOURCE_FORMAT_CONF, "parquet")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All files of a CSV feed as text, each column found by the header line of its own file."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in data_files(spark, path):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    if not by_header:
        return reader.csv(path)
    parts = [reader.option("basePath", path).csv(files) if is_folder(spark, path) else reader.csv(files) for files in by_header.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; for CSV, bind columns by header name.

    A CSV ledger sent only once may lack ``extract_ts``, which is then NULL.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = read_csv_text(spark, path)
        if "extract_ts" in schema.fieldNames() and "extract_ts" not in raw.columns:
            raw = raw.withColumn("extract_ts", F.lit(None).cast("string"))
        return raw.select([
            (F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType)
             else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ])
    return spark.read.schema(schema).format(fmt).load(path)


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.LEDGER, fmt)


def read_attributes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.ATTRIBUTES, fmt)


def read_financials(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.FINANCIALS, fmt)


def read_label_definitions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_typed(spark, path, schemas.LABEL_DEFINITIONS, fmt)


class Sources:
    """The four raw tables of one source folder, each read on demand.

    They are files or folders named ``<table>.parquet`` or ``<table>.csv``; the
    format is ``fmt``, or the session's setting where that is not given.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt or source_format(spark)

    def _path(self, table: str) -> str:
        return table_path(self.source_dir, table, self.fmt)

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self._path(LEDGER_TABLE), self.fmt)

    def attributes(self) -> DataFrame:
        return read_attributes(self.spark, self._path(ATTRIBUTES_TABLE), self.fmt)

    def financials(self) -> DataFrame:
        return read_financials(self.spark, self._path(FINANCIALS_TABLE), self.fmt)

    def label_definitions(self) -> DataFrame:
        return read_label_definitions(self.spark, self._path(LABEL_DEFINITIONS_TABLE), self.fmt)
