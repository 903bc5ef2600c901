-- Silver payments with their money as decimals, and their month.
SELECT
    * REPLACE (amount::DECIMAL(27, 9) AS amount, revenue::DECIMAL(27, 9) AS revenue),
    date_trunc('month', transaction_date)::DATE AS month
FROM silver_transactions
