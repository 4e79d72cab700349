"""Declared schemas and column lists of every layer.

Nothing is inferred: sources are read with these schemas and every layer
projects its columns in the order listed here.
"""

from pyspark.sql import types as T

# Loan ledger extract, as handed over by the ledger system.
LEDGER = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("loan_start_date", T.DateType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("installment_num", T.IntegerType()),
    T.StructField("loan_amt", T.DoubleType()),
    T.StructField("due_amt", T.DoubleType()),
    T.StructField("paid_amt", T.DoubleType()),
    T.StructField("overdue_amt", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("extract_ts", T.TimestampType()),
])
LEDGER_COLUMNS = LEDGER.fieldNames()
LEDGER_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

# Customer attributes feed: text as received, only the date typed.
ATTRIBUTES = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["Customer_ID", "Name", "Age", "SSN", "Occupation"]]
    + [T.StructField("snapshot_date", T.DateType())]
)
ATTRIBUTES_COLUMNS = ATTRIBUTES.fieldNames()

# Customer financials feed: every column but the key and the date is text.
FINANCIALS_TEXT_COLUMNS = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age",
    "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance",
]
FINANCIALS = T.StructType(
    [T.StructField("Customer_ID", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in FINANCIALS_TEXT_COLUMNS]
    + [T.StructField("snapshot_date", T.DateType())]
)
FINANCIALS_COLUMNS = FINANCIALS.fieldNames()

LABEL_DEFINITIONS = T.StructType([
    T.StructField("label_def", T.StringType()),
    T.StructField("dpd", T.IntegerType()),
    T.StructField("mob", T.IntegerType()),
])

# Silver loan_daily: the ledger typed, amounts as 32-bit floats, plus delinquency.
SILVER_LOAN_TYPES = {
    "loan_id": T.StringType(), "Customer_ID": T.StringType(),
    "loan_start_date": T.DateType(), "tenure": T.IntegerType(),
    "installment_num": T.IntegerType(), "loan_amt": T.FloatType(),
    "due_amt": T.FloatType(), "paid_amt": T.FloatType(), "overdue_amt": T.FloatType(),
    "balance": T.FloatType(), "snapshot_date": T.DateType(), "extract_ts": T.TimestampType(),
}
SILVER_LOAN_DERIVED = ["mob", "installments_missed", "first_missed_date", "dpd"]
SILVER_LOAN_COLUMNS = LEDGER_COLUMNS + SILVER_LOAN_DERIVED
# The merged (one row per loan and month) silver table leads with its key.
SILVER_LOAN_KEYED_COLUMNS = (
    ["loan_id", "snapshot_date"]
    + [c for c in LEDGER_COLUMNS if c not in ("loan_id", "snapshot_date")]
    + SILVER_LOAN_DERIVED
)
SILVER_LOAN = T.StructType(
    [T.StructField(c, t) for c, t in SILVER_LOAN_TYPES.items()]
    + [T.StructField("mob", T.IntegerType()), T.StructField("installments_missed", T.IntegerType()),
       T.StructField("first_missed_date", T.DateType()), T.StructField("dpd", T.IntegerType())]
)

LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]
LABEL_STORE = T.StructType([
    T.StructField("loan_id", T.StringType()), T.StructField("Customer_ID", T.StringType()),
    T.StructField("label", T.IntegerType()), T.StructField("label_def", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

# Typed financial columns after cleaning, in feed order.
FINANCIALS_CLEAN_TYPES = {
    "Annual_Income": "float", "Monthly_Inhand_Salary": "float", "Num_Bank_Accounts": "int",
    "Num_Credit_Card": "int", "Interest_Rate": "float", "Num_of_Loan": "int",
    "Type_of_Loan": "string", "Delay_from_due_date": "int", "Num_of_Delayed_Payment": "int",
    "Changed_Credit_Limit": "float", "Num_Credit_Inquiries": "int", "Credit_Mix": "string",
    "Outstanding_Debt": "float", "Credit_Utilization_Ratio": "float",
    "Credit_History_Age": "string", "Payment_of_Min_Amount": "string",
    "Total_EMI_per_month": "float", "Amount_invested_monthly": "float",
    "Payment_Behaviour": "string", "Monthly_Balance": "float",
}
FINANCIALS_NUMERIC = [c for c, t in FINANCIALS_CLEAN_TYPES.items() if t != "string"]
ENCODED_COLUMNS = [
    "years", "months", "Credit_History_Months", "spending_scale", "value_payments_scale",
    "Credit_Mix_scale", "is_payment_min_amount_yes", "is_payment_min_amount_no",
    "debt_to_income_ratio", "income_to_emi_ratio", "emi_to_balance_ratio",
]
ATTRIBUTE_VALUE_COLUMNS = ["Name", "Age", "SSN", "Occupation"]
SILVER_CUSTOMER_COLUMNS = (
    ["Customer_ID", "snapshot_date"] + ATTRIBUTE_VALUE_COLUMNS
    + list(FINANCIALS_CLEAN_TYPES) + ENCODED_COLUMNS
)

# The 25 numeric features kept in the gold feature store, in store order.
FEATURES = [
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly",
    "Monthly_Balance", "Credit_History_Months", "spending_scale", "value_payments_scale",
    "Credit_Mix_scale", "is_payment_min_amount_yes", "is_payment_min_amount_no",
    "debt_to_income_ratio", "income_to_emi_ratio", "emi_to_balance_ratio",
]
FEATURE_STORE_COLUMNS = ["Customer_ID"] + FEATURES
FEATURE_STORE_DATED_COLUMNS = ["Customer_ID", "snapshot_date"] + FEATURES
