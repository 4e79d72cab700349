"""Upsert of ledger extracts into silver loan_daily, latest extract winning.

A merged table keeps what each batch brought, one small set of files per batch,
and finds the latest row per loan and month on reading.  A late row therefore
adds one row and rewrites nothing.  Now and then all rows are written anew as
one version that later reads start from.  Folders below the table's path:

* ``changes``: rows by snapshot month and batch; a batch that is replayed
  replaces its own files, so a replay changes nothing;
* ``whole``: published versions, each named by the last batch it holds;
* ``_committed``: the last finished batch and the newest extract time merged.

Gold label rows of the months a batch touches are rebuilt from the merged rows.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake import schemas
from loanlake.functions.delinquency import label_def
from loanlake.operators import loans
from loanlake.sources.storage import (current_version, publish, read_or_empty, read_text_file, write_months,
                                      write_partitioned, write_text_file)

CHANGES = T.StructType([*schemas.SILVER_LOAN.fields, T.StructField("batch_id", T.LongType())])
#: Batches after which the merged rows are written anew as one version.
BATCHES_PER_VERSION = 50


def read_merged(spark: SparkSession, path: str, months: list[dt.date] | None = None) -> DataFrame:
    """The latest row per loan and month of the merged table at ``path``; with ``months``, only of those."""
    columns = schemas.SILVER_LOAN_KEYED_COLUMNS
    version = current_version(spark, f"{path}/whole")
    rows = read_or_empty(spark, f"{path}/changes", CHANGES)
    if version is None:
        rows = rows.select(*columns)
    else:
        rows = rows.where(F.col("batch_id") > int(version)).select(*columns).unionByName(
            read_or_empty(spark, f"{path}/whole/{version}", schemas.SILVER_LOAN, columns))
    if months is not None:
        rows = rows.where(F.col("snapshot_date").isin(months))
    latest = Window.partitionBy("loan_id", "snapshot_date").orderBy(F.col("extract_ts").desc())
    return rows.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1).select(*columns)


def _committed(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text_file(spark, f"{path}/_committed") or '{"batch": -1, "extract_micros": null}')


def merge_ledger_batch(batch: DataFrame, path: str, start=loans.DEFAULT_START,
                       end=loans.DEFAULT_END, labels_path: str | None = None,
                       dpd: int = loans.DEFAULT_DPD, mob: int = loans.DEFAULT_MOB,
                       batch_id: int | None = None) -> list[dt.date]:
    """Merge one batch of raw ledger rows into the merged table at ``path``.

    ``batch_id`` numbers the batches upwards; without it, the batch follows the
    last finished one.  Returns the snapshot months the batch touched.
    """
    spark = batch.sparkSession
    done = _committed(spark, path)
    number = done["batch"] + 1 if batch_id is None else batch_id
    incoming = loans.silver_loan_daily_latest(batch, start, end)
    write_partitioned(incoming.withColumn("batch_id", F.lit(number).cast("long")), f"{path}/changes",
                      ["snapshot_date", "batch_id"])
    # At most one row per month of the range reaches the driver.
    touched = read_or_empty(spark, f"{path}/changes", CHANGES).where(F.col("batch_id") == number) \
        .groupBy("snapshot_date").agg(F.max(F.unix_micros("extract_ts"))).collect()
    months = sorted(row[0] for row in touched)
    if labels_path and months:
        labels = loans.label_store(read_merged(spark, path, months), dpd, mob)
        write_months(labels, labels_path, schemas.LABEL_STORE, months, within={"label_def": label_def(dpd, mob)})
    newest = max((m for m in (done["extract_micros"], *(row[1] for row in touched)) if m is not None), default=None)
    write_text_file(spark, f"{path}/_committed", json.dumps({"batch": number, "extract_micros": newest}))
    if number - int(current_version(spark, f"{path}/whole") or -1) >= BATCHES_PER_VERSION:
        publish(read_merged(spark, path), f"{path}/whole", str(number), ["snapshot_date"])
    return months


def merge_new_extracts(ledger: DataFrame, path: str, **options) -> list[dt.date]:
    """Merge the rows of ``ledger`` extracted since the last finished batch.

    Extracts arrive in order of ``extract_ts``.  Rows as new as the newest merged
    one are taken again, because a batch may end between them; that changes
    nothing.  After a stop the next call resumes from the last finished batch.
    """
    newest = _committed(ledger.sparkSession, path)["extract_micros"]
    if newest is not None:
        since = F.timestamp_micros(F.lit(newest))
        ledger = ledger.where((F.col("extract_ts") >= since) | F.col("extract_ts").isNull())
    return merge_ledger_batch(ledger, path, **options)
