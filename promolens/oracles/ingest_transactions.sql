SELECT * FROM clean_customer_transactions
