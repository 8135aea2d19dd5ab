WITH sends AS (SELECT DISTINCT campaign_id, send_date, date_trunc('month', send_date)::DATE AS send_month FROM clean_email_campaigns),
counted AS (
    SELECT *, (SELECT COUNT(*) FROM clean_customer_transactions t WHERE t.campaign_reference = s.campaign_id) AS matched_purchases,
        (SELECT COUNT(*) FROM clean_customer_transactions t WHERE t.referral_source = 'Email' AND date_trunc('month', t.transaction_date) = s.send_month) AS n,
        (SELECT COUNT(*) FROM clean_customer_transactions t WHERE t.referral_source = 'Email' AND date_trunc('month', t.transaction_date) = s.send_month
            AND t.campaign_reference IS NULL) AS missing
    FROM sends s
)
SELECT campaign_id, send_date, send_month, matched_purchases, CASE WHEN send_month IS NOT NULL THEN n END AS email_purchases,
    CASE WHEN send_month IS NOT NULL THEN missing END AS without_reference,
    ROUND(missing * 100 / NULLIF(n, 0) + 1e-9, 1)::DECIMAL(18,1) AS without_reference_pct
FROM counted
