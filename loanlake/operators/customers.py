"""Customer feeds to the silver customer table and the gold feature store,
plus the audits and histories built on them.

Cleaning reads every number from text through a double: ratios are derived in
double precision and narrowing to the stored int and float types happens last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schemas
from loanlake.functions import cleaning as C
from loanlake.functions import encoding as E

# Columns whose every '_' is deleted before reading the number.
UNDERSCORE_STRIPPED = ["Annual_Income", "Num_of_Loan", "Num_of_Delayed_Payment",
                       "Outstanding_Debt", "Amount_invested_monthly"]
# Column whose every '_' stands for a missing digit 0.
UNDERSCORE_AS_ZERO = ["Changed_Credit_Limit"]
# Columns where a negative value is impossible and becomes 0.
FLOORED_AT_ZERO = ["Num_Bank_Accounts", "Delay_from_due_date", "Num_of_Delayed_Payment",
                   "Changed_Credit_Limit"]
# Columns where a missing value means 0 (unreadable text still gives NULL).
MISSING_MEANS_ZERO = ["Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
                      "Interest_Rate", "Delay_from_due_date", "Num_Credit_Inquiries",
                      "Credit_Utilization_Ratio", "Total_EMI_per_month", "Monthly_Balance"]


def clean_attributes(attributes: DataFrame) -> DataFrame:
    """Attributes with Age scrubbed to a whole number; other columns unchanged."""
    return attributes.select(
        "Customer_ID", "Name", C.scrub_age("Age").alias("Age"), "SSN", "Occupation", "snapshot_date"
    )


def _scrubbed_number(name: str) -> Column:
    """The financial column's number after its text scrub, before any floor or fill."""
    if name in UNDERSCORE_STRIPPED:
        return C.read_number(C.delete_chars(name, "_"))
    if name in UNDERSCORE_AS_ZERO:
        return C.read_number(C.replace_char(name, "_", "0"))
    return C.read_number(name)


def _cleaned_value(name: str, number: Column) -> Column:
    """Floor, fill and loan-count repair applied to a scrubbed number (still double)."""
    v = number
    if name in FLOORED_AT_ZERO:
        v = C.floor_at_zero(v)
    if name == "Num_of_Loan":
        v = C.repair_loan_count(v, "Type_of_Loan").cast("double")
    if name in MISSING_MEANS_ZERO:
        v = F.when(F.col(name).isNull(), F.lit(0.0)).otherwise(v)
    return v


def _narrow(value: Column, type_name: str) -> Column:
    return C.whole_number(value) if type_name == "int" else value.cast("float")


def prepare_financials(financials: DataFrame) -> DataFrame:
    """Cleaned financial columns (typed) and the encoded features, for every row."""
    numbers = {c: _cleaned_value(c, _scrubbed_number(c)) for c in schemas.FINANCIALS_NUMERIC}
    with_numbers = financials.select(
        "*", *[v.alias(f"_num_{c}") for c, v in numbers.items()]
    )

    def num(c: str) -> Column:
        return F.col(f"_num_{c}")

    years_raw = E.duration_part("Credit_History_Age", "Years")
    months_raw = E.duration_part("Credit_History_Age", "Months")
    out = []
    for c, t in schemas.FINANCIALS_CLEAN_TYPES.items():
        out.append((_narrow(num(c), t) if t != "string" else F.col(c)).alias(c))
    out += [
        F.coalesce(years_raw, F.lit(0)).alias("years"),
        F.coalesce(months_raw, F.lit(0)).alias("months"),
        F.coalesce(E.history_months(years_raw, months_raw), F.lit(0)).alias("Credit_History_Months"),
        E.spending_scale().alias("spending_scale"),
        E.value_payments_scale().alias("value_payments_scale"),
        E.credit_mix_scale().alias("Credit_Mix_scale"),
        E.is_exactly("Payment_of_Min_Amount", "Yes").alias("is_payment_min_amount_yes"),
        E.is_exactly("Payment_of_Min_Amount", "No").alias("is_payment_min_amount_no"),
        E.safe_ratio(num("Outstanding_Debt"), num("Annual_Income")).alias("debt_to_income_ratio"),
        E.safe_ratio(num("Monthly_Inhand_Salary"), num("Total_EMI_per_month")).alias("income_to_emi_ratio"),
        E.safe_ratio(num("Total_EMI_per_month"), num("Monthly_Balance")).alias("emi_to_balance_ratio"),
    ]
    return with_numbers.select("Customer_ID", *out, "snapshot_date")


def clean_financials(financials: DataFrame) -> DataFrame:
    """The financials feed typed and scrubbed, in feed order."""
    return prepare_financials(financials).select(*schemas.FINANCIALS_COLUMNS)


def encode_financials(financials: DataFrame) -> DataFrame:
    """The encoded features of every financials row, keyed by customer and date."""
    return prepare_financials(financials).select("Customer_ID", "snapshot_date", *schemas.ENCODED_COLUMNS)


def silver_customer(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Cleaned attributes left-joined to cleaned, encoded financials on customer and date.

    Keys match exactly; NULL never matches; several financials rows for one key
    repeat the attributes row; unmatched attributes keep NULL financials.
    """
    left = clean_attributes(attributes)
    right = prepare_financials(financials)
    return left.join(right, ["Customer_ID", "snapshot_date"], "left").select(
        *schemas.SILVER_CUSTOMER_COLUMNS
    )


def feature_store(silver: DataFrame) -> DataFrame:
    """Customer id and the 25 numeric features; no name, SSN or date."""
    return silver.select(*schemas.FEATURE_STORE_COLUMNS)


def feature_store_dated(silver: DataFrame) -> DataFrame:
    """The feature store with each row's snapshot date kept."""
    return silver.select(*schemas.FEATURE_STORE_DATED_COLUMNS)


def join_audit(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """How the two feeds match on (Customer_ID, snapshot_date) before the join.

    Both feeds are reduced to row counts per key first, so the audit never
    multiplies rows, whatever the duplicate keys.
    """
    keys = ["Customer_ID", "snapshot_date"]
    a = attributes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_attr"))
    f = financials.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_fin"))
    cond = (a["Customer_ID"] == f["Customer_ID"]) & (a["snapshot_date"] == f["snapshot_date"])
    both = a.join(f, cond, "full_outer").select("n_attr", "n_fin")
    n_attr, n_fin = F.col("n_attr"), F.col("n_fin")
    zero = F.lit(0).cast("long")
    return both.agg(
        F.coalesce(F.sum(n_attr), zero).alias("attribute_rows"),
        F.coalesce(F.sum(n_fin), zero).alias("financial_rows"),
        F.coalesce(F.sum(n_attr * F.coalesce(n_fin, F.lit(1))), zero).alias("joined_rows"),
        F.coalesce(F.sum(F.when(n_fin.isNull(), n_attr)), zero).alias("unmatched_attribute_rows"),
        F.coalesce(F.sum(F.when(n_attr.isNull(), n_fin)), zero).alias("unmatched_financial_rows"),
        F.coalesce(F.sum(F.when(n_fin >= 2, n_attr)), zero).alias("multiplied_attribute_rows"),
    )


def _rows_at_latest_date(rows: DataFrame) -> DataFrame:
    """Each customer's rows at its latest snapshot date.

    The latest date per customer is a partial aggregation; the join back is on
    (customer, date), so even a customer holding many rows spreads by date.
    """
    latest = rows.groupBy("Customer_ID").agg(F.max("snapshot_date").alias("_latest"))
    latest = latest.select(F.col("Customer_ID").alias("_cid"), "_latest")
    return rows.join(latest, (F.col("Customer_ID") == F.col("_cid"))
                     & (F.col("snapshot_date") == F.col("_latest"))).drop("_cid", "_latest")


def latest_profile(dated: DataFrame) -> DataFrame:
    """One row per customer at its latest snapshot date, with ``snapshot_rows``.

    Ties at that date go to the row that sorts first over the output columns,
    NULL first: the minimum of a struct of the features, whose ordering puts
    NULL fields first.  Every step aggregates partially before its shuffle, so
    no customer's rows are gathered into one task.
    """
    at_latest = _rows_at_latest_date(dated.where(F.col("snapshot_date").isNotNull()))
    picked = at_latest.groupBy("Customer_ID", "snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.min(F.struct(*schemas.FEATURES)).alias("_f"),
    )
    return picked.select("Customer_ID", "snapshot_date", "snapshot_rows",
                         *[F.col(f"_f.{c}").alias(c) for c in schemas.FEATURES])


def profile_with_undated(dated: DataFrame) -> DataFrame:
    """Like :func:`latest_profile`, with customers that have only undated rows too (``snapshot_date`` NULL)."""
    before_all = F.lit("0001-01-01").cast("date")
    profile = latest_profile(dated.withColumn("snapshot_date", F.coalesce("snapshot_date", before_all)))
    return profile.withColumn("snapshot_date", F.nullif("snapshot_date", before_all))


def duplicate_customers(features: DataFrame) -> DataFrame:
    """Customers with two or more feature-store rows, and how many of them differ."""
    distinct_rows = features.groupBy(*features.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_customer = distinct_rows.groupBy("Customer_ID").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_customer.where(F.col("rows") >= 2).select("Customer_ID", "rows", "distinct_rows")


def conflicting_keys(attributes: DataFrame) -> DataFrame:
    """Customer snapshots sent more than once with different attribute values."""
    keys = ["Customer_ID", "snapshot_date"]
    distinct_rows = attributes.groupBy(*schemas.ATTRIBUTES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    grouped = distinct_rows.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sort_array(F.collect_set("Age")).alias("ages"),
    )
    return grouped.where(F.col("distinct_rows") >= 2).select(*keys, "rows", "distinct_rows", "ages")


def shared_ssns(attributes: DataFrame) -> DataFrame:
    """Well-formed SSNs carried by two or more distinct customer ids."""
    pairs = attributes.select(C.well_formed_ssn("SSN").alias("ssn"), "Customer_ID") \
        .where(F.col("ssn").isNotNull()).distinct()
    grouped = pairs.groupBy("ssn").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sort_array(F.collect_list("Customer_ID")).alias("customer_ids"),
    )
    return grouped.where(F.col("customers") >= 2)


def junk_report(financials: DataFrame) -> DataFrame:
    """Per numeric financials column: missing, underscored, unreadable and negative raw values.

    A raw value is negative when its text, read as a number as it is, is below
    0 (``'-3_'`` is not a number, so it counts as underscored, not negative).
    One aggregation pass computes all 60 counts; the result is then unpivoted.
    """
    both = financials.select(
        *[F.col(c).alias(f"_raw_{c}") for c in schemas.FINANCIALS_NUMERIC],
        *[C.read_number(c).alias(f"_pre_{c}") for c in schemas.FINANCIALS_NUMERIC],
        *[_narrow(_cleaned_value(c, _scrubbed_number(c)), schemas.FINANCIALS_CLEAN_TYPES[c]).alias(f"_cln_{c}")
          for c in schemas.FINANCIALS_NUMERIC],
    )
    aggs = []
    for c in schemas.FINANCIALS_NUMERIC:
        r, p, k = F.col(f"_raw_{c}"), F.col(f"_pre_{c}"), F.col(f"_cln_{c}")
        aggs += [
            F.count_if(r.isNull()).alias(f"{c}__null"),
            F.count_if(r.contains("_")).alias(f"{c}__underscore"),
            F.count_if(r.isNotNull() & k.isNull()).alias(f"{c}__unreadable"),
            F.count_if(p < 0).alias(f"{c}__negative"),
        ]
    wide = both.agg(*aggs)
    return unpivot_metrics(wide, schemas.FINANCIALS_NUMERIC,
                           ["null", "underscore", "unreadable", "negative"],
                           "column_name",
                           ["null_values", "underscore_values", "unreadable_values", "negative_values"])


def unpivot_metrics(wide: DataFrame, names: list[str], metrics: list[str],
                    name_col: str, out_cols: list[str]) -> DataFrame:
    """Turn one row of ``<name>__<metric>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col),
                 *[F.col(f"`{n}__{m}`").alias(o) for m, o in zip(metrics, out_cols)])
        for n in names
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_m")).select("_m.*")


def occupation_by_customer(attributes: DataFrame) -> DataFrame:
    """Each customer's occupation at its latest dated snapshot, trimmed and lower-cased.

    Ties at that date take the smallest occupation, NULL last; empty text and
    placeholders of underscores become NULL.
    """
    rows = attributes.where(F.col("snapshot_date").isNotNull()).select("Customer_ID", "snapshot_date", "Occupation")
    picked = _rows_at_latest_date(rows).groupBy("Customer_ID").agg(F.min("Occupation").alias("Occupation"))
    occ = F.lower(C.strip_spaces("Occupation"))
    return picked.select(
        "Customer_ID",
        F.when(occ.isNull() | (occ == "") | occ.rlike("^_+$"), F.lit(None)).otherwise(occ).alias("occupation"),
    )


def bad_rate_by_occupation(labels: DataFrame, attributes: DataFrame) -> DataFrame:
    """Label-store bad rate per borrower occupation (``unknown`` when none is known).

    Labels are reduced to counts per customer before the join, so a borrower
    with a large share of loans adds one row, not its loans, to the shuffle.
    """
    per_customer = labels.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("_labels"), F.sum("label").alias("_bad")
    )
    joined = per_customer.join(occupation_by_customer(attributes), "Customer_ID", "left")
    return joined.groupBy(F.coalesce(F.col("occupation"), F.lit("unknown")).alias("occupation")).agg(
        F.sum("_labels").cast("long").alias("labels"), F.sum("_bad").cast("long").alias("bad"),
    ).withColumn("bad_rate", F.col("bad") / F.col("labels"))


def label_coverage(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Per label month: label rows, and how many have a borrower in the feature store."""
    per_key = labels.groupBy("snapshot_date", "Customer_ID").agg(F.count(F.lit(1)).alias("_n"))
    known = features.select("Customer_ID").where(F.col("Customer_ID").isNotNull()).distinct() \
        .withColumn("_known", F.lit(1))
    joined = per_key.join(known, "Customer_ID", "left")
    return joined.groupBy("snapshot_date").agg(
        F.sum("_n").cast("long").alias("label_rows"),
        F.coalesce(F.sum(F.when(F.col("_known") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("with_features"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("without_features"),
    )


def declared_vs_observed(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each customer's declared loan count against distinct ledger loans for its exact id."""
    observed = ledger.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        F.count_distinct("loan_id").alias("_ledger_loans")
    )
    joined = profile.select("Customer_ID", F.col("Num_of_Loan").alias("declared_loans")) \
        .join(observed, "Customer_ID", "left")
    ledger_loans = F.coalesce(F.col("_ledger_loans"), F.lit(0).cast("long"))
    return joined.select(
        "Customer_ID", "declared_loans", ledger_loans.alias("ledger_loans"),
        (ledger_loans - F.col("declared_loans").cast("long")).alias("difference"),
    )


def attribute_history(attributes: DataFrame) -> DataFrame:
    """Versions of each customer's cleaned attributes with validity intervals (SCD type 2).

    Per customer and date one row is kept (largest Age, then smallest Name, SSN
    and Occupation, NULL lowest); a date opens a new version when any value
    differs from the previous date's, NULL equal to NULL.  ``seen_on`` lists the
    dates at which a version was sent, so that later merges can split it.
    """
    cleaned = clean_attributes(attributes).where(F.col("snapshot_date").isNotNull())
    return _versions_from_snapshots(cleaned)


def _daily_pick(rows: DataFrame) -> DataFrame:
    """One row per (customer, date): largest Age, then smallest Name, SSN, Occupation, NULL lowest.

    Two partial aggregations and a join on the key instead of a window, so a
    key sent very many times never lands whole in one task.
    """
    keys = ["Customer_ID", "snapshot_date"]
    ages = rows.groupBy(*keys).agg(F.max("Age").alias("_age"))
    ages = ages.select(F.col("Customer_ID").alias("_cid"), F.col("snapshot_date").alias("_date"), "_age")
    oldest = rows.join(ages, (F.col("Customer_ID") == F.col("_cid")) & (F.col("snapshot_date") == F.col("_date"))
                       & F.col("Age").eqNullSafe(F.col("_age")))
    picked = oldest.groupBy(*keys).agg(F.first("_age").alias("Age"),
                                       F.min(F.struct("Name", "SSN", "Occupation")).alias("_v"))
    return picked.select(*keys, "_v.Name", "Age", "_v.SSN", "_v.Occupation")


def _versions_from_snapshots(rows: DataFrame) -> DataFrame:
    # After the daily pick a customer has at most one row per snapshot date.
    daily = _daily_pick(rows)
    by_customer = Window.partitionBy("Customer_ID")
    order = by_customer.orderBy("snapshot_date")
    values = schemas.ATTRIBUTE_VALUE_COLUMNS
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.lag(v).over(order))
    opens = F.lag("snapshot_date").over(order).isNull() | changed
    versions = daily.withColumn("_opens", opens.cast("int")).withColumn("_version", F.sum("_opens").over(order)) \
        .groupBy("Customer_ID", "_version", *values) \
        .agg(F.min("snapshot_date").alias("valid_from"), F.array_sort(F.collect_list("snapshot_date")).alias("seen_on"))
    nxt = F.lead("valid_from").over(by_customer.orderBy("valid_from"))
    return versions.select("Customer_ID", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
                           *values, "seen_on")


def merge_attribute_history(history: DataFrame, new_attributes: DataFrame) -> DataFrame:
    """Merge new attribute snapshots into a version history.

    Only customers present in the new rows are recomputed: their versions are
    turned back into one row per date they were sent at, united with the new
    cleaned rows and versioned again, which closes the previous current version
    when a value changed.  Late snapshots give the same history as a full
    rebuild.  Other customers' versions pass through untouched, and merging the
    same rows again changes nothing.
    """
    new_rows = clean_attributes(new_attributes).where(F.col("snapshot_date").isNotNull())
    touched = new_rows.select("Customer_ID").distinct()
    keep = history.join(touched, "Customer_ID", "left_anti")
    reopen = history.join(touched, "Customer_ID", "left_semi").select(
        "Customer_ID", "Name", "Age", "SSN", "Occupation",
        F.explode("seen_on").alias("snapshot_date"),
    )
    redone = _versions_from_snapshots(reopen.unionByName(new_rows.select(*reopen.columns)))
    return keep.unionByName(redone.select(*keep.columns))
