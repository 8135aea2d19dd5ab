SELECT 'Clean Customer Master' AS table_name, COUNT(*)::BIGINT AS total_rows, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
    COUNT(*) FILTER (WHERE age IS NULL)::BIGINT AS missing_age, COUNT(*) FILTER (WHERE state IS NULL)::BIGINT AS missing_state,
    COUNT(*) FILTER (WHERE email_opt_in)::BIGINT AS opted_in_count, MIN(signup_date) AS earliest_signup,
    MAX(signup_date) AS latest_signup FROM clean_customer_master
