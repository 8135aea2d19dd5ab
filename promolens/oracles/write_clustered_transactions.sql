SELECT *, strftime(transaction_date, '%Y-%m') AS transaction_month FROM clean_customer_transactions
