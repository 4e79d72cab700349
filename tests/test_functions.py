"""Column functions on small hand-built rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlake import schemas
from loanlake.operators import customers, loans

D = dt.date

# (snapshot_date, due_amt, overdue_amt) -> (installments_missed, first_missed_date, dpd, label at 30)
DELINQUENCY_CASES = [
    (D(2023, 7, 1), 1000.0, 0.0, 0, None, 0, 0),            # up to date
    (D(2023, 7, 1), 1000.0, 1000.0, 1, D(2023, 6, 1), 30, 1),  # threshold is inclusive
    (D(2023, 7, 1), 1000.0, 1.0, 1, D(2023, 6, 1), 30, 1),     # any shortfall rounds up
    (D(2023, 7, 1), 1000.0, 2500.0, 3, D(2023, 4, 1), 91, 1),  # several months
    (D(2023, 3, 1), 1000.0, 1000.0, 1, D(2023, 2, 1), 28, 0),  # February
    (D(2024, 3, 1), 1000.0, 1000.0, 1, D(2024, 2, 1), 29, 0),  # leap year
    (D(2023, 7, 1), 0.0, 0.0, 0, None, 0, 0),                  # zero over zero
    (D(2023, 7, 1), 0.0, 500.0, 0, None, None, 0),             # overdue with nothing due
    (D(2023, 7, 1), None, 500.0, 0, None, None, 0),            # missing due amount
    (D(2023, 7, 1), 1000.0, None, 0, None, 0, 0),              # missing overdue amount
    (D(2023, 7, 1), 1000.0, -1500.0, -1, None, 0, 0),          # paid ahead
    (D(2023, 7, 1), 333.33, 999.99, 4, D(2023, 3, 1), 122, 1),  # 32-bit float rounding
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _ledger_rows(spark, cases):
    # Made-up loan and customer ids for the test.
    rows = []
    for i, (snap, due, overdue, *_rest) in enumerate(cases):
        rows.append((f"LN{i:010d}", "CID-0000000A", D(2023, 1, 1), 10, 6, 1000.0, due, 0.0, overdue, 500.0,
                     snap, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_delinquency_cases(spark, ansi):
    silver = loans.silver_loan_daily(_ledger_rows(spark, DELINQUENCY_CASES), "2023-01-01", "2025-12-01")
    got = {r["loan_id"]: r for r in silver.collect()}
    labels = {r["loan_id"]: r["label"] for r in loans.label_store(silver, 30, 6).collect()}
    for i, (_s, _d, _o, missed, first, dpd, label) in enumerate(DELINQUENCY_CASES):
        row = got[f"LN{i:010d}"]
        assert (row["installments_missed"], row["first_missed_date"], row["dpd"]) == (missed, first, dpd), i
        assert labels[f"LN{i:010d}"] == label, i


def test_silver_fills_missing_numbers_with_zero(spark, ansi):
    # A made-up ledger row with its numbers missing.
    row = ("LN0000000001", None, None, None, 3, None, None, None, None, None, D(2023, 5, 1), dt.datetime(2023, 5, 2))
    out = loans.silver_loan_daily(spark.createDataFrame([row], schemas.LEDGER)).collect()[0]
    assert (out["tenure"], out["loan_amt"], out["due_amt"], out["balance"], out["dpd"]) == (0, 0.0, 0.0, 0.0, 0)


def test_mid_month_and_null_dates_are_not_ingested(spark):
    # Made-up ledger rows for the test.
    rows = [("LN1", "CID-0000000A", D(2023, 1, 1), 10, 1, 1.0, 1.0, 1.0, 0.0, 1.0, d, dt.datetime(2023, 1, 2))
            for d in [D(2023, 2, 1), D(2023, 2, 15), None, D(2022, 12, 1), D(2026, 1, 1)]]
    out = loans.select_months(spark.createDataFrame(rows, schemas.LEDGER), "2023-01-01", "2025-12-01")
    assert [r["snapshot_date"] for r in out.collect()] == [D(2023, 2, 1)]


def _financials(spark, **values):
    # Made-up customer and feed values for the test.
    row = {c: None for c in schemas.FINANCIALS_COLUMNS}
    row.update({"Customer_ID": "CID-0000000A", "snapshot_date": D(2023, 1, 1)}, **values)
    return spark.createDataFrame([tuple(row[c] for c in schemas.FINANCIALS_COLUMNS)], schemas.FINANCIALS)


def _attributes(spark, ages):
    # Made-up customers, names and SSN-shaped text for the test.
    rows = [(f"CID-{i:08X}", "Name", a, "123-45-6789", "Lawyer", D(2023, 1, 1)) for i, a in enumerate(ages)]
    return spark.createDataFrame(rows, schemas.ATTRIBUTES)


def test_age_scrub(spark, ansi):
    out = customers.clean_attributes(_attributes(spark, ["34_", "-532", " 41", "n/a", None, "4321", "3.7"]))
    assert [r["Age"] for r in out.orderBy("Customer_ID").collect()] == [34, 532, 41, None, None, 4321, 3]


@pytest.mark.parametrize("values, expected", [
    ({"Annual_Income": "__900__"}, {"Annual_Income": 900.0}),
    ({"Annual_Income": "_"}, {"Annual_Income": None}),
    ({"Changed_Credit_Limit": "_"}, {"Changed_Credit_Limit": 0.0}),
    ({"Changed_Credit_Limit": "5_"}, {"Changed_Credit_Limit": 50.0}),
    ({"Changed_Credit_Limit": "-3.25"}, {"Changed_Credit_Limit": 0.0}),
    ({"Changed_Credit_Limit": "-0.5"}, {"Changed_Credit_Limit": 0.0}),
    ({"Num_of_Loan": "0_", "Type_of_Loan": "Car"}, {"Num_of_Loan": 0}),
    ({"Num_of_Loan": "-100", "Type_of_Loan": "Car, and Home"}, {"Num_of_Loan": 2}),
    ({"Num_of_Loan": None, "Type_of_Loan": "Car"}, {"Num_of_Loan": 1}),
    ({"Num_of_Loan": "3", "Type_of_Loan": None}, {"Num_of_Loan": None}),
    ({"Num_Credit_Inquiries": "4.0"}, {"Num_Credit_Inquiries": 4}),
    ({"Num_Bank_Accounts": "3.7"}, {"Num_Bank_Accounts": 3}),
    ({"Num_Bank_Accounts": "-1"}, {"Num_Bank_Accounts": 0}),
    ({"Num_Bank_Accounts": None}, {"Num_Bank_Accounts": 0}),
    ({"Monthly_Balance": "__-333333333333333333333333333__"}, {"Monthly_Balance": None}),
])
def test_financials_cleaning(spark, ansi, values, expected):
    out = customers.clean_financials(_financials(spark, **values)).collect()[0]
    for c, v in expected.items():
        assert out[c] == (pytest.approx(v) if isinstance(v, float) else v), c


@pytest.mark.parametrize("values, expected", [
    ({"Credit_History_Age": "10 Years and 9 Months"}, {"Credit_History_Months": 129, "years": 10, "months": 9}),
    ({"Credit_History_Age": "1 Year and 2 Months"}, {"Credit_History_Months": 0, "years": 0, "months": 2}),
    ({"Credit_History_Age": None}, {"Credit_History_Months": 0, "years": 0, "months": 0}),
    ({"Payment_Behaviour": "High_spent_Medium_value_payments"}, {"spending_scale": 2, "value_payments_scale": 2}),
    ({"Payment_Behaviour": "Low_spent_Large_value_payments"}, {"spending_scale": 1, "value_payments_scale": 3}),
    ({"Payment_Behaviour": "!@9#%8"}, {"spending_scale": 0, "value_payments_scale": 0}),
    ({"Credit_Mix": "Good"}, {"Credit_Mix_scale": 3}),
    ({"Credit_Mix": "good"}, {"Credit_Mix_scale": 0}),
    ({"Payment_of_Min_Amount": "Yes"}, {"is_payment_min_amount_yes": 1, "is_payment_min_amount_no": 0}),
    ({"Payment_of_Min_Amount": "NM"}, {"is_payment_min_amount_yes": 0, "is_payment_min_amount_no": 0}),
    ({"Outstanding_Debt": "500", "Annual_Income": "999"}, {"debt_to_income_ratio": 0.5}),
    ({"Outstanding_Debt": "500", "Annual_Income": None}, {"debt_to_income_ratio": 0.0}),
    ({"Outstanding_Debt": "500", "Annual_Income": "-1"}, {"debt_to_income_ratio": 0.0}),
    ({"Monthly_Inhand_Salary": "3000", "Total_EMI_per_month": "99"}, {"income_to_emi_ratio": 30.0}),
    ({"Monthly_Inhand_Salary": "3000", "Total_EMI_per_month": None}, {"income_to_emi_ratio": 3000.0}),
    ({"Total_EMI_per_month": "50", "Monthly_Balance": "199"}, {"emi_to_balance_ratio": 0.25}),
    ({"Total_EMI_per_month": "50", "Monthly_Balance": None}, {"emi_to_balance_ratio": 50.0}),
    ({"Total_EMI_per_month": "50", "Monthly_Balance": "junk"}, {"emi_to_balance_ratio": 0.0}),
])
def test_financials_encoding(spark, ansi, values, expected):
    out = customers.encode_financials(_financials(spark, **values)).collect()[0]
    for c, v in expected.items():
        assert out[c] == (pytest.approx(v) if isinstance(v, float) else v), c


def test_customer_join_keeps_unmatched_and_multiplies(spark):
    # Made-up customers, names and SSN-shaped text for the test.
    attrs = spark.createDataFrame([
        ("CID-0000000A", "A", "30", "123-45-6789", "Lawyer", D(2023, 1, 1)),
        ("CID-0000000A", "A", "30", "123-45-6789", "Lawyer", D(2023, 2, 1)),
        ("cid-0000000a", "A", "30", "123-45-6789", "Lawyer", D(2023, 1, 1)),
        ("CID-0000000B", "B", "40", None, None, None),
    ], schemas.ATTRIBUTES)
    fin_rows = [_financials(spark, Annual_Income="100", snapshot_date=D(2023, 1, 1)),
                _financials(spark, Annual_Income="200", snapshot_date=D(2023, 1, 1)),
                _financials(spark, Customer_ID="CID-0000000B", snapshot_date=None)]
    fins = fin_rows[0].unionByName(fin_rows[1]).unionByName(fin_rows[2])
    out = customers.silver_customer(attrs, fins)
    rows = out.collect()
    assert len(rows) == 5
    jan = sorted(r["Annual_Income"] for r in rows
                 if r["Customer_ID"] == "CID-0000000A" and r["snapshot_date"] == D(2023, 1, 1))
    assert jan == [100.0, 200.0]
    unmatched = [r for r in rows if r["snapshot_date"] == D(2023, 2, 1) or r["Customer_ID"] != "CID-0000000A"]
    assert all(r["Annual_Income"] is None and r["debt_to_income_ratio"] is None for r in unmatched)
    assert "Name" not in customers.feature_store(out).columns and "SSN" not in customers.feature_store(out).columns
    audit = customers.join_audit(attrs, fins).collect()[0].asDict()
    assert audit == {"attribute_rows": 4, "financial_rows": 3, "joined_rows": 5, "unmatched_attribute_rows": 3,
                     "unmatched_financial_rows": 1, "multiplied_attribute_rows": 1}


def test_month_spine(spark):
    from loanlake.functions.dates import month_spine
    assert [r[0] for r in month_spine(spark, "2023-11-15", "2024-01-01").collect()] == \
        [D(2023, 11, 1), D(2023, 12, 1), D(2024, 1, 1)]
    assert month_spine(spark, "2023-03-01", "2023-01-01").count() == 0


def test_silver_plan_is_a_pushed_down_scan_without_python_or_shuffle(spark, data_dir, capsys):
    from loanlake.plans import jobs
    jobs._silver(spark, str(data_dir / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(snapshot_date,2023-01-01)" in plan
    assert "LessThanOrEqual(snapshot_date,2025-12-01)" in plan


def test_latest_profile_breaks_ties_left_to_right_with_null_first(spark):
    from loanlake.operators import customers
    cols = schemas.FEATURE_STORE_DATED_COLUMNS

    def row(cid, date, **values):
        data = {c: None for c in cols}
        data.update({"Customer_ID": cid, "snapshot_date": date}, **values)
        return tuple(data[c] for c in cols)

    # Made-up feature rows: ties at the latest date decided by Age, then Annual_Income.
    rows = [
        row("CID-0000000A", D(2023, 1, 1), Age=20),
        row("CID-0000000A", D(2023, 5, 1), Age=30, Annual_Income=10.0),
        row("CID-0000000A", D(2023, 5, 1), Age=None, Annual_Income=99.0),
        row("CID-0000000B", D(2023, 5, 1), Age=40, Annual_Income=5.0),
        row("CID-0000000B", D(2023, 5, 1), Age=40, Annual_Income=None),
        row("CID-0000000B", D(2023, 5, 1), Age=41, Annual_Income=None),
        row("CID-0000000C", None, Age=50),
    ]
    types = {"Age": "int", "Annual_Income": "float"}
    ddl = ", ".join(["Customer_ID string", "snapshot_date date"]
                    + [f"{c} {types.get(c, 'double')}" for c in schemas.FEATURES])
    out = {r["Customer_ID"]: r for r in customers.latest_profile(spark.createDataFrame(rows, ddl)).collect()}
    assert set(out) == {"CID-0000000A", "CID-0000000B"}
    a, b = out["CID-0000000A"], out["CID-0000000B"]
    assert (a["snapshot_date"], a["snapshot_rows"], a["Age"], a["Annual_Income"]) == (D(2023, 5, 1), 2, None, 99.0)
    assert (b["snapshot_rows"], b["Age"], b["Annual_Income"]) == (3, 40, None)
