"""Named jobs of the data mart, each a function of ``(spark, source_dir)``.

``source_dir`` holds the raw extracts as Parquet tables (``lms_loan_daily``,
``features_attributes``, ``features_financials``, ``label_definitions``).
Jobs that build tables write them below the session's work root (see
:mod:`loanlake.session`) and return the written table read back; the others
return a lazy DataFrame.  Jobs that keep a table current take its folder as
``target``: a later run with the same folder resumes where the last one ended.  Parameters default to the mart's standard settings:
months 2023-01-01 to 2025-12-01 and the label definition 30 days past due at
the sixth month on book.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from loanlake import schemas
from loanlake.operators import customers, identity, ledger, loans, model, names, portfolio, profiling, risk, scorecard
from loanlake.plans import backfill
from loanlake.plans.merge import merge_new_extracts, read_merged
from loanlake.session import new_run_dir
from loanlake.sources import tables
from loanlake.sources.storage import (current_version, is_folder, publish, read_or_empty, read_table, replace_table,
                                      write_months, write_partitioned)
from loanlake.streaming import ledger_stream

START, END = loans.DEFAULT_START, loans.DEFAULT_END
DPD, MOB = loans.DEFAULT_DPD, loans.DEFAULT_MOB
LATEST_MONTH = dt.date(2025, 12, 1)
BASELINE_YEAR = 2023


def _src(spark: SparkSession, source_dir: str) -> tables.Sources:
    return tables.Sources(spark, source_dir)


def _silver(spark, source_dir) -> DataFrame:
    return loans.silver_loan_daily(_src(spark, source_dir).ledger(), START, END)


def _silver_latest(spark, source_dir) -> DataFrame:
    return loans.silver_loan_daily_latest(_src(spark, source_dir).ledger(), START, END)


def _silver_customer(spark, source_dir) -> DataFrame:
    src = _src(spark, source_dir)
    return customers.silver_customer(src.attributes(), src.financials())


def _stored_by_month(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written by snapshot month, replacing the months they have, and read back."""
    write_partitioned(rows, path, ["snapshot_date"])
    return read_or_empty(rows.sparkSession, path, rows.schema, rows.columns)


# ---------------------------------------------------------------- bronze

def bronze_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze ledger for the month range, partitioned by snapshot month; rows unchanged."""
    path = new_run_dir(spark, "bronze_ledger") + "/lms"
    backfill.ingest_bronze_ledger(_src(spark, source_dir).ledger(), path, START, END)
    return read_table(spark, path, schemas.LEDGER)


def bronze_attributes_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze copy of the whole attributes feed."""
    path = new_run_dir(spark, "bronze_attributes") + "/attributes"
    backfill.ingest_bronze_table(_src(spark, source_dir).attributes(), path)
    return read_table(spark, path, schemas.ATTRIBUTES)


def bronze_financials_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze copy of the whole financials feed."""
    path = new_run_dir(spark, "bronze_financials") + "/financials"
    backfill.ingest_bronze_table(_src(spark, source_dir).financials(), path)
    return read_table(spark, path, schemas.FINANCIALS)


# ---------------------------------------------------------------- silver and gold

def silver_loan_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver loan_daily for the month range, written by snapshot month."""
    path = new_run_dir(spark, "silver_loan_daily") + "/loan_daily"
    write_months(_silver(spark, source_dir), path, schemas.SILVER_LOAN,
                 backfill.requested_months(START, END))
    return read_table(spark, path, schemas.SILVER_LOAN, schemas.SILVER_LOAN_COLUMNS)


def attributes_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes feed with Age scrubbed to a whole number; other values as received."""
    return customers.clean_attributes(_src(spark, source_dir).attributes())


def financials_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financials feed read into numbers: scrubbed, loan counts repaired, negatives floored."""
    return customers.clean_financials(_src(spark, source_dir).financials())


def financials_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-history months, behaviour scales, credit-mix code, payment flags and ratios per row."""
    return customers.encode_financials(_src(spark, source_dir).financials())


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer table, written once; the join runs once for write and count."""
    path = new_run_dir(spark, "silver_customer") + "/customer"
    replace_table(_silver_customer(spark, source_dir), path)
    return spark.read.parquet(path).select(*schemas.SILVER_CUSTOMER_COLUMNS)


def gold_label_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold label store (30 dpd at mob 6), written by snapshot month."""
    path = new_run_dir(spark, "gold_label_store") + "/label_store"
    write_months(loans.label_store(_silver(spark, source_dir), DPD, MOB), path,
                 schemas.LABEL_STORE, backfill.requested_months(START, END))
    return read_table(spark, path, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)


def gold_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold feature store: customer id and 25 numeric features."""
    path = new_run_dir(spark, "gold_feature_store") + "/feature_store"
    replace_table(customers.feature_store(_silver_customer(spark, source_dir)), path)
    return spark.read.parquet(path).select(*schemas.FEATURE_STORE_COLUMNS)


def feature_store_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature store with each row's snapshot date, so customer snapshots stay apart."""
    return customers.feature_store_dated(_silver_customer(spark, source_dir))


def label_store_multi_definition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels for every definition in use, written by definition and snapshot month."""
    src = _src(spark, source_dir)
    path = new_run_dir(spark, "label_store_multi") + "/label_store"
    labels = loans.label_store_multi(_silver(spark, source_dir), src.label_definitions())
    write_partitioned(labels, path, ["label_def", "snapshot_date"])
    return read_table(spark, path, schemas.LABEL_STORE, schemas.LABEL_COLUMNS)


def monthly_backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer for the month range and report per-month row counts."""
    layout = backfill.run_backfill(spark, source_dir, new_run_dir(spark, "backfill"), START, END, DPD, MOB)
    return backfill.layer_counts(spark, layout, START, END)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every layer and audit the row counts of each stage."""
    layout = backfill.run_backfill(spark, source_dir, new_run_dir(spark, "backfill"), START, END, DPD, MOB)
    return backfill.stage_counts(spark, layout, START, END)


# ---------------------------------------------------------------- ledger hygiene

def ledger_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ledger row per loan and snapshot date: the latest extract."""
    return ledger.latest_versions(_src(spark, source_dir).ledger())


def ledger_restatements_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan snapshots sent more than once with different values, first and last amounts."""
    return ledger.restatements(_src(spark, source_dir).ledger())


def ledger_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every ledger row in one pass and return the quarantined rows with reasons.

    The checked ledger is written once, partitioned by a ``quarantined`` flag:
    ``quarantined=false`` is the clean ledger, ``quarantined=true`` the quarantine.
    """
    path = new_run_dir(spark, "ledger_validation") + "/checked_ledger"
    validated = ledger.validate_ledger(_src(spark, source_dir).ledger())
    write_partitioned(validated.withColumn("quarantined", F.size("reasons") > 0), path, ["quarantined"],
                      rebalance=False)
    checked = StructType(schemas.LEDGER.fields + [
        StructField("reasons", ArrayType(StringType())), StructField("quarantined", BooleanType())])
    return read_or_empty(spark, path, checked).where("quarantined").drop("quarantined")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot date: rows, rows extracted a week or more late, and the worst delay."""
    return ledger.late_arrivals(_src(spark, source_dir).ledger())


def ledger_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months missing inside each loan's run of monthly snapshots."""
    return ledger.snapshot_gaps(_src(spark, source_dir).ledger())


def mob_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose instalment number disagrees with the months since the loan's start."""
    return ledger.mob_date_mismatch(ledger.latest_versions(_src(spark, source_dir).ledger()))


def ledger_balance_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots whose balance or overdue amount disagrees with the payment history."""
    latest = ledger.latest_versions(_src(spark, source_dir).ledger())
    return ledger.balance_consistency(latest)


def missing_snapshot_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the range with no ledger row dated on their first day."""
    return ledger.missing_months(_src(spark, source_dir).ledger(), START, END)


def customer_id_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger customer ids missing from the attributes feed, and whether they match once normalised."""
    src = _src(spark, source_dir)
    return ledger.customer_id_mismatch(src.ledger(), src.attributes())


def silver_loan_daily_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the extracts not merged yet into the silver table below ``target`` and return the table."""
    root = target or new_run_dir(spark, "silver_merge")
    merge_new_extracts(_src(spark, source_dir).ledger(), f"{root}/loan_daily", labels_path=f"{root}/label_store")
    return read_merged(spark, f"{root}/loan_daily")


# ---------------------------------------------------------------- labels and curves

def bad_rate_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rows 30+ days past due per month on book, loans started before 2024."""
    return loans.bad_rate_curve(_silver(spark, source_dir), DPD, loans.COMPLETED_COHORT_CUTOFF)


def final_instalment_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenth-instalment rows of loans started before 2024 with their 30-dpd flag."""
    return loans.final_instalment_outcomes(_silver(spark, source_dir), DPD)


def label_store_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label rows and distinct borrowers over every month of the label store."""
    return loans.label_store_summary(loans.label_store(_silver(spark, source_dir), DPD, MOB))


def label_definition_bad_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad rate of every label definition in use, per snapshot month."""
    src = _src(spark, source_dir)
    return loans.label_rates(loans.label_store_multi(_silver(spark, source_dir), src.label_definitions()))


def bad_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label-store bad rate by the borrower's latest occupation."""
    labels = loans.label_store(_silver(spark, source_dir), DPD, MOB)
    return customers.bad_rate_by_occupation(labels, _src(spark, source_dir).attributes())


def label_customer_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label month, how many label rows have a borrower in the feature store."""
    labels = loans.label_store(_silver(spark, source_dir), DPD, MOB)
    return customers.label_coverage(labels, customers.feature_store(_silver_customer(spark, source_dir)))


def label_restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per label month: labels judged on the ledger as first sent against the latest extracts."""
    return loans.restatement_impact(_src(spark, source_dir).ledger(), START, END, DPD, MOB)


# ---------------------------------------------------------------- portfolio (merged silver)

def payment_holiday_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots with money overdue but nothing due, whose days past due are undefined."""
    return portfolio.payment_holidays(_silver_latest(spark, source_dir))


def prepayment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans that paid ahead of schedule: first month ahead, largest amount, months ahead."""
    return portfolio.prepayments(_silver_latest(spark, source_dir))


def portfolio_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio totals: loans, balance, due, paid, overdue and delinquent loans."""
    return portfolio.monthly_summary(_silver_latest(spark, source_dir), DPD)


def delinquency_bucket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, balance and share per days-past-due bucket and month."""
    return portfolio.bucket_distribution(_silver_latest(spark, source_dir))


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How loans move between days-past-due buckets from one month to the next."""
    return portfolio.roll_rates(_silver_latest(spark, source_dir))


def vintage_bad_rate_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad rate and balance at risk by origination month and month on book."""
    return portfolio.vintage_curves(_silver_latest(spark, source_dir), DPD)


def cure_rate_by_mob(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans 30+ days past due at a month on book that are current the next."""
    return portfolio.cure_rates(_silver_latest(spark, source_dir), DPD)


def first_delinquency_mob(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every loan that reaches 30 days past due, its first such snapshot."""
    return portfolio.first_delinquency(_silver_latest(spark, source_dir), DPD)


def loan_lifecycle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per loan: span of snapshots, worst dpd, whether it went bad, latest terms."""
    out = portfolio.loan_lifecycle(_silver_latest(spark, source_dir), DPD)
    return out.select("loan_id", "Customer_ID", "loan_start_date", "tenure", "loan_amt", "first_snapshot",
                      "last_snapshot", "snapshots", "max_dpd", "ever_bad", "last_balance")


def customer_exposure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per borrower: loans, open loans, balance and worst dpd at each loan's latest month."""
    return portfolio.customer_exposure(_silver_latest(spark, source_dir))


def monthly_originations(spark: SparkSession, source_dir: str) -> DataFrame:
    """New loans per start month: count, principal and average tenure."""
    latest = ledger.latest_versions(_src(spark, source_dir).ledger())
    return portfolio.originations(latest)


def time_to_default_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier survival against first reaching 30 days past due, by month on book."""
    return portfolio.survival_curve(_silver_latest(spark, source_dir), DPD)


def exposure_weighted_bad_rate_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance-weighted share 30+ days past due per month on book, loans started before 2024."""
    return portfolio.exposure_weighted_curve(_silver_latest(spark, source_dir), DPD,
                                             loans.COMPLETED_COHORT_CUTOFF)


def top_overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty borrowers with the most money overdue at the latest month."""
    return portfolio.top_overdue(_silver_latest(spark, source_dir), LATEST_MONTH, 20)


def delinquency_forecast_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket mix projected twelve months ahead with the observed roll rates."""
    return portfolio.bucket_forecast(_silver_latest(spark, source_dir), LATEST_MONTH, 12)


def roll_rate_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between days-past-due buckets by the quarter in which the loans started."""
    return risk.roll_rates_by_vintage(_silver_latest(spark, source_dir))


def expected_default_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance expected to fall 90 days past due within a year, per month and bucket."""
    return risk.expected_exposure(_silver_latest(spark, source_dir))


def loss_provision_run(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly loss provisions per bucket, written by month; a rerun replaces the months it has."""
    return _stored_by_month(risk.loss_provisions(_silver_latest(spark, source_dir)), target or new_run_dir(spark, "loss_provisions") + "/provisions")


def behaviour_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment behaviour of every borrower and month, written by month."""
    return _stored_by_month(risk.behaviour_features(_silver_latest(spark, source_dir)), new_run_dir(spark, "behaviour_features") + "/features")


def loan_history_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each loan month with the time in which it was current, written by month.

    :func:`loanlake.operators.loans.as_known` reads the loans of any past date from it.
    """
    history = loans.loan_history(_src(spark, source_dir).ledger(), START, END, DPD, MOB)
    return _stored_by_month(history, new_run_dir(spark, "loan_history") + "/history")


def dpd_quantiles_by_mob_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of dpd among late rows, per month on book."""
    return profiling.dpd_quantiles_by_mob(_silver_latest(spark, source_dir))


def distinct_customers_by_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct borrowers per snapshot month (HyperLogLog++)."""
    return profiling.distinct_customers_by_month(_src(spark, source_dir).ledger())


def heavy_hitter_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers holding at least 1% of ledger rows: the skew behind joins and partitions."""
    return profiling.heavy_hitters(_src(spark, source_dir).ledger(), 0.01)


# ---------------------------------------------------------------- customers and features

def customer_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the attributes and financials feeds match before the customer join."""
    src = _src(spark, source_dir)
    return customers.join_audit(src.attributes(), src.financials())


def customer_latest_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer with features as of its latest snapshot."""
    return customers.latest_profile(customers.feature_store_dated(_silver_customer(spark, source_dir)))


def declared_vs_observed_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's declared loan count against the loans the ledger holds for it."""
    profile = customer_latest_profile(spark, source_dir)
    return customers.declared_vs_observed(profile, _src(spark, source_dir).ledger())


def feature_store_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with several feature-store rows, and how many of them differ."""
    return customers.duplicate_customers(customers.feature_store(_silver_customer(spark, source_dir)))


def attributes_conflicting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer snapshots sent more than once with different attribute values."""
    return customers.conflicting_keys(_src(spark, source_dir).attributes())


def customer_attributes_scd2(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the attributes feed into the history table at ``target`` and return the validity intervals."""
    path = target or new_run_dir(spark, "attribute_history")
    feed, version = _src(spark, source_dir).attributes(), current_version(spark, path)
    history = customers.attribute_history(feed) if version is None else \
        customers.merge_attribute_history(spark.read.parquet(f"{path}/{version}"), feed)
    publish(history, path, uuid.uuid4().hex)
    return spark.read.parquet(f"{path}/{current_version(spark, path)}").drop("seen_on")


def ssn_shared_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed SSNs carried by more than one customer id."""
    return customers.shared_ssns(_src(spark, source_dir).attributes())


def financials_junk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric financials column: missing, underscored, unreadable and negative raw values."""
    return customers.junk_report(_src(spark, source_dir).financials())


def feature_profile_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, NULLs, range, mean and spread of every feature-store feature."""
    return profiling.feature_stats(customers.feature_store(_silver_customer(spark, source_dir)))


def feature_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of every feature, for binning and monitoring."""
    return profiling.feature_quantiles(customers.feature_store(_silver_customer(spark, source_dir)))


def feature_drift_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population stability of each feature per month against the 2023 customer base."""
    dated = customers.feature_store_dated(_silver_customer(spark, source_dir))
    return profiling.population_stability(dated, baseline_year=BASELINE_YEAR)


def feature_rank_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of every pair of features, to find redundant ones."""
    return scorecard.rank_correlations(customers.feature_store(_silver_customer(spark, source_dir)))


def similar_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of names alike but for a typing error, with the customers that carry them, written once."""
    path = new_run_dir(spark, "similar_names") + "/pairs"
    replace_table(names.similar_names(_src(spark, source_dir).attributes()), path)
    return spark.read.parquet(path)


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked through shared SSNs or identical names, as clusters."""
    return identity.identity_clusters(_src(spark, source_dir).attributes())


# ---------------------------------------------------------------- model

def _training(spark, source_dir) -> DataFrame:
    labels = loans.label_store(_silver_latest(spark, source_dir), DPD, MOB)
    return model.training_set(labels, customers.feature_store_dated(_silver_customer(spark, source_dir)))


def point_in_time_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 30-dpd-at-mob-6 label with the borrower's features as of the label's month."""
    return _training(spark, source_dir)


def _labels_with_features(spark, source_dir) -> DataFrame:
    """Every row of the gold label store, repeats kept, with the borrower's features as of its month."""
    labels = loans.label_store(_silver(spark, source_dir), DPD, MOB)
    return model.training_set(labels, customers.feature_store_dated(_silver_customer(spark, source_dir)))


def feature_woe_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of evidence and information value of every feature against the default label."""
    return scorecard.evidence_bins(_labels_with_features(spark, source_dir))


def default_model_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold scores of the best of several default models.

    The folder of the run gets every candidate's area under the ROC curve (``report``)
    and the winner trained on all labels (``model``).
    """
    path = new_run_dir(spark, "model_selection")
    _, fitted, scores, report = model.compare_models(_labels_with_features(spark, source_dir))
    replace_table(report, f"{path}/report")
    if fitted is not None:
        fitted.write().overwrite().save(f"{path}/model")
    return scores


def score_reason_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every customer, at its latest snapshot, the features that raise its default probability most."""
    fitted, _ = model.train(_training(spark, source_dir))
    dated = customers.feature_store_dated(_silver_customer(spark, source_dir))
    return model.reason_codes(fitted, customers.profile_with_undated(dated))


# Labels before the first date train the calibrated model; those before the second calibrate it.
CALIBRATION_START, CALIBRATION_END = dt.date(2024, 7, 1), dt.date(2025, 1, 1)


def calibrated_default_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default probabilities that match observed rates; the run's ``bands`` compare both on later labels."""
    scores = model.calibrated_scores(_labels_with_features(spark, source_dir), CALIBRATION_START, CALIBRATION_END)
    replace_table(model.probability_bands(scores), new_run_dir(spark, "calibration") + "/bands")
    return scores


def default_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the default model and report held-out quality and coefficients."""
    _, report = model.train(_training(spark, source_dir))
    return report


def default_model_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every feature-store customer, at its latest snapshot, with a freshly trained default model."""
    fitted, _ = model.train(_training(spark, source_dir))
    dated = customers.feature_store_dated(_silver_customer(spark, source_dir))
    return model.score(fitted, customers.profile_with_undated(dated))


# First label month scored out of time by the default-model backtest.
BACKTEST_CUTOFF = dt.date(2025, 1, 1)


def default_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-time check of the default model: fit on labels before 2025, report each later month."""
    return model.backtest_report(model.out_of_time_scores(_training(spark, source_dir), BACKTEST_CUTOFF))


# ---------------------------------------------------------------- streaming

def _ledger_stream_args(spark: SparkSession, source_dir: str) -> dict:
    """Where the stream finds the ledger: in one file of the folder, or in a folder of its own."""
    if tables.source_format(spark) != "parquet":
        raise ValueError("the streaming jobs read Parquet extracts only")
    path = tables.table_path(source_dir, tables.LEDGER_TABLE)
    if is_folder(spark, path):
        return {"ledger_folder": path, "file_glob": "*"}
    return {"ledger_folder": source_dir, "file_glob": f"{tables.LEDGER_TABLE}.parquet"}


def streaming_bronze_ledger_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Incremental bronze ingest of the ledger extract files; returns the bronze ledger."""
    layout = ledger_stream.run_bronze_stream(spark, root=target or new_run_dir(spark, "stream_bronze"),
                                             **_ledger_stream_args(spark, source_dir))
    return ledger_stream.bronze_from_stream(spark, layout)


def streaming_silver_loan_daily(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Silver loan_daily kept current from the ledger read as a stream."""
    layout = ledger_stream.run_silver_stream(spark, root=target or new_run_dir(spark, "stream_silver"), **_ledger_stream_args(spark, source_dir),
                                             with_labels=False)
    return ledger_stream.silver_from_stream(spark, layout)


def streaming_label_store(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Gold labels emitted and updated from the ledger read as a stream."""
    layout = ledger_stream.run_silver_stream(spark, root=target or new_run_dir(spark, "stream_labels"),
                                             **_ledger_stream_args(spark, source_dir))
    return ledger_stream.labels_from_stream(spark, layout).select(
        "loan_id", "snapshot_date", "Customer_ID", "label", "label_def")


def streaming_portfolio_monthly(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Monthly portfolio totals from on-time rows of the ledger stream; late rows set aside."""
    layout = ledger_stream.run_portfolio_stream(spark, root=target or new_run_dir(spark, "stream_portfolio"),
                                                **_ledger_stream_args(spark, source_dir))
    return ledger_stream.totals_from_stream(spark, layout)


def streaming_delinquency_alerts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One alert per loan when it first reaches 30 days past due, from the ledger stream."""
    layout = ledger_stream.run_alert_stream(spark, root=target or new_run_dir(spark, "stream_alerts"),
                                            **_ledger_stream_args(spark, source_dir))
    return ledger_stream.alerts_from_stream(spark, layout)
