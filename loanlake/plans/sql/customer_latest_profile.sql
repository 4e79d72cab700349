-- One row per customer at its latest snapshot date.
WITH attrs AS (
    SELECT Customer_ID, Name, TRY_CAST(trunc(TRY_CAST(trim(translate(Age, '_-', '')) AS DOUBLE)) AS INTEGER) AS Age,
           SSN, Occupation, snapshot_date
    FROM features_attributes
), fin_num AS (
    SELECT *,
           TRY_CAST(trim(replace(Annual_Income, '_', '')) AS DOUBLE) AS n_Annual_Income,
           (CASE WHEN Monthly_Inhand_Salary IS NULL THEN 0.0 ELSE TRY_CAST(trim(Monthly_Inhand_Salary) AS DOUBLE) END) AS n_Monthly_Inhand_Salary,
           (CASE WHEN Num_Bank_Accounts IS NULL THEN 0.0 ELSE (CASE WHEN TRY_CAST(trim(Num_Bank_Accounts) AS DOUBLE) < 0 THEN 0.0 ELSE TRY_CAST(trim(Num_Bank_Accounts) AS DOUBLE) END) END) AS n_Num_Bank_Accounts,
           (CASE WHEN Num_Credit_Card IS NULL THEN 0.0 ELSE TRY_CAST(trim(Num_Credit_Card) AS DOUBLE) END) AS n_Num_Credit_Card,
           (CASE WHEN Interest_Rate IS NULL THEN 0.0 ELSE TRY_CAST(trim(Interest_Rate) AS DOUBLE) END) AS n_Interest_Rate,
           (CASE WHEN TRY_CAST(trim(replace(Num_of_Loan, '_', '')) AS DOUBLE) = 0 THEN 0 ELSE length(Type_of_Loan) - length(replace(Type_of_Loan, ',', '')) + 1 END) AS n_Num_of_Loan,
           (CASE WHEN Delay_from_due_date IS NULL THEN 0.0 ELSE (CASE WHEN TRY_CAST(trim(Delay_from_due_date) AS DOUBLE) < 0 THEN 0.0 ELSE TRY_CAST(trim(Delay_from_due_date) AS DOUBLE) END) END) AS n_Delay_from_due_date,
           (CASE WHEN TRY_CAST(trim(replace(Num_of_Delayed_Payment, '_', '')) AS DOUBLE) < 0 THEN 0.0 ELSE TRY_CAST(trim(replace(Num_of_Delayed_Payment, '_', '')) AS DOUBLE) END) AS n_Num_of_Delayed_Payment,
           (CASE WHEN TRY_CAST(trim(replace(Changed_Credit_Limit, '_', '0')) AS DOUBLE) < 0 THEN 0.0 ELSE TRY_CAST(trim(replace(Changed_Credit_Limit, '_', '0')) AS DOUBLE) END) AS n_Changed_Credit_Limit,
           (CASE WHEN Num_Credit_Inquiries IS NULL THEN 0.0 ELSE TRY_CAST(trim(Num_Credit_Inquiries) AS DOUBLE) END) AS n_Num_Credit_Inquiries,
           TRY_CAST(trim(replace(Outstanding_Debt, '_', '')) AS DOUBLE) AS n_Outstanding_Debt,
           (CASE WHEN Credit_Utilization_Ratio IS NULL THEN 0.0 ELSE TRY_CAST(trim(Credit_Utilization_Ratio) AS DOUBLE) END) AS n_Credit_Utilization_Ratio,
           (CASE WHEN Total_EMI_per_month IS NULL THEN 0.0 ELSE TRY_CAST(trim(Total_EMI_per_month) AS DOUBLE) END) AS n_Total_EMI_per_month,
           TRY_CAST(trim(replace(Amount_invested_monthly, '_', '')) AS DOUBLE) AS n_Amount_invested_monthly,
           (CASE WHEN Monthly_Balance IS NULL THEN 0.0 ELSE TRY_CAST(trim(Monthly_Balance) AS DOUBLE) END) AS n_Monthly_Balance,
           TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Years', 1) AS INTEGER) AS y_raw,
           TRY_CAST(regexp_extract(Credit_History_Age, '(\d+) Months', 1) AS INTEGER) AS m_raw
    FROM features_financials
), fin AS (
    SELECT Customer_ID,
           CAST(n_Annual_Income AS FLOAT) AS Annual_Income,
           CAST(n_Monthly_Inhand_Salary AS FLOAT) AS Monthly_Inhand_Salary,
           TRY_CAST(trunc(n_Num_Bank_Accounts) AS INTEGER) AS Num_Bank_Accounts,
           TRY_CAST(trunc(n_Num_Credit_Card) AS INTEGER) AS Num_Credit_Card,
           CAST(n_Interest_Rate AS FLOAT) AS Interest_Rate,
           TRY_CAST(trunc(n_Num_of_Loan) AS INTEGER) AS Num_of_Loan,
           Type_of_Loan AS Type_of_Loan,
           TRY_CAST(trunc(n_Delay_from_due_date) AS INTEGER) AS Delay_from_due_date,
           TRY_CAST(trunc(n_Num_of_Delayed_Payment) AS INTEGER) AS Num_of_Delayed_Payment,
           CAST(n_Changed_Credit_Limit AS FLOAT) AS Changed_Credit_Limit,
           TRY_CAST(trunc(n_Num_Credit_Inquiries) AS INTEGER) AS Num_Credit_Inquiries,
           Credit_Mix AS Credit_Mix,
           CAST(n_Outstanding_Debt AS FLOAT) AS Outstanding_Debt,
           CAST(n_Credit_Utilization_Ratio AS FLOAT) AS Credit_Utilization_Ratio,
           Credit_History_Age AS Credit_History_Age,
           Payment_of_Min_Amount AS Payment_of_Min_Amount,
           CAST(n_Total_EMI_per_month AS FLOAT) AS Total_EMI_per_month,
           CAST(n_Amount_invested_monthly AS FLOAT) AS Amount_invested_monthly,
           Payment_Behaviour AS Payment_Behaviour,
           CAST(n_Monthly_Balance AS FLOAT) AS Monthly_Balance,
           snapshot_date,
           coalesce(y_raw, 0) AS years,
           coalesce(m_raw, 0) AS months,
           coalesce(TRY_CAST(CAST(y_raw AS BIGINT) * 12 + m_raw AS INTEGER), 0) AS Credit_History_Months,
           CASE regexp_extract(Payment_Behaviour, '(Low|High)_spent', 1) WHEN 'Low' THEN 1 WHEN 'High' THEN 2 ELSE 0 END AS spending_scale,
           CASE regexp_extract(Payment_Behaviour, '(Small|Medium|Large)_value_payments', 1)
                WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Large' THEN 3 ELSE 0 END AS value_payments_scale,
           CASE Credit_Mix WHEN 'Bad' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Good' THEN 3 ELSE 0 END AS Credit_Mix_scale,
           CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 ELSE 0 END AS is_payment_min_amount_yes,
           CASE WHEN Payment_of_Min_Amount = 'No' THEN 1 ELSE 0 END AS is_payment_min_amount_no,
           coalesce(n_Outstanding_Debt / NULLIF(n_Annual_Income + 1, 0), 0) AS debt_to_income_ratio,
           coalesce(n_Monthly_Inhand_Salary / NULLIF(n_Total_EMI_per_month + 1, 0), 0) AS income_to_emi_ratio,
           coalesce(n_Total_EMI_per_month / NULLIF(n_Monthly_Balance + 1, 0), 0) AS emi_to_balance_ratio
    FROM fin_num
), customer AS (
    SELECT a.Customer_ID, a.snapshot_date, a.Name, a.Age, a.SSN, a.Occupation,
           f.Annual_Income, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, f.Interest_Rate, f.Num_of_Loan, f.Type_of_Loan, f.Delay_from_due_date, f.Num_of_Delayed_Payment, f.Changed_Credit_Limit, f.Num_Credit_Inquiries, f.Credit_Mix, f.Outstanding_Debt, f.Credit_Utilization_Ratio, f.Credit_History_Age, f.Payment_of_Min_Amount, f.Total_EMI_per_month, f.Amount_invested_monthly, f.Payment_Behaviour, f.Monthly_Balance, f.years, f.months, f.Credit_History_Months, f.spending_scale, f.value_payments_scale, f.Credit_Mix_scale, f.is_payment_min_amount_yes, f.is_payment_min_amount_no, f.debt_to_income_ratio, f.income_to_emi_ratio, f.emi_to_balance_ratio
    FROM attrs a LEFT JOIN fin f ON a.Customer_ID = f.Customer_ID AND a.snapshot_date = f.snapshot_date
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY Customer_ID, snapshot_date) AS snapshot_rows,
           row_number() OVER (PARTITION BY Customer_ID ORDER BY snapshot_date DESC,
                              Age ASC NULLS FIRST, Annual_Income ASC NULLS FIRST, Monthly_Inhand_Salary ASC NULLS FIRST, Num_Bank_Accounts ASC NULLS FIRST, Num_Credit_Card ASC NULLS FIRST, Interest_Rate ASC NULLS FIRST, Num_of_Loan ASC NULLS FIRST, Delay_from_due_date ASC NULLS FIRST, Num_of_Delayed_Payment ASC NULLS FIRST, Changed_Credit_Limit ASC NULLS FIRST, Num_Credit_Inquiries ASC NULLS FIRST, Outstanding_Debt ASC NULLS FIRST, Credit_Utilization_Ratio ASC NULLS FIRST, Total_EMI_per_month ASC NULLS FIRST, Amount_invested_monthly ASC NULLS FIRST, Monthly_Balance ASC NULLS FIRST, Credit_History_Months ASC NULLS FIRST, spending_scale ASC NULLS FIRST, value_payments_scale ASC NULLS FIRST, Credit_Mix_scale ASC NULLS FIRST, is_payment_min_amount_yes ASC NULLS FIRST, is_payment_min_amount_no ASC NULLS FIRST, debt_to_income_ratio ASC NULLS FIRST, income_to_emi_ratio ASC NULLS FIRST, emi_to_balance_ratio ASC NULLS FIRST) AS pick
    FROM customer WHERE snapshot_date IS NOT NULL
), profile AS (
    SELECT Customer_ID, snapshot_date, snapshot_rows, Age, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Credit_History_Months, spending_scale, value_payments_scale, Credit_Mix_scale, is_payment_min_amount_yes, is_payment_min_amount_no, debt_to_income_ratio, income_to_emi_ratio, emi_to_balance_ratio FROM ranked WHERE pick = 1
)
SELECT * FROM profile
