SELECT DISTINCT ON (transaction_id) * FROM exact_payments
