WITH sends AS (
    SELECT DISTINCT campaign_id, send_date FROM clean_email_campaigns WHERE send_date IS NOT NULL AND campaign_id <> ''
),
received AS (SELECT DISTINCT TRIM(campaign_id) AS campaign_id, TRIM(customer_id) AS customer_id FROM staging_email_recipients),
bought AS (SELECT DISTINCT customer_id, transaction_date AS day FROM clean_customer_transactions),
days AS (SELECT DISTINCT send_date FROM sends),
warm AS (SELECT DISTINCT customer_id, send_date FROM days JOIN bought ON day BETWEEN send_date - 90 AND send_date - 1),
responding AS (SELECT DISTINCT customer_id, send_date FROM days JOIN bought ON day BETWEEN send_date AND send_date + 7),
pairs AS (
    SELECT CASE WHEN w.customer_id IS NULL THEN 'Cold' ELSE 'Warm' END AS audience,
        r.customer_id IS NOT NULL AS received, p.customer_id IS NOT NULL AS responded
    FROM sends s JOIN clean_customer_master c ON c.signup_date <= s.send_date
    LEFT JOIN received r ON r.campaign_id = s.campaign_id AND r.customer_id = c.customer_id
    LEFT JOIN warm w ON w.customer_id = c.customer_id AND w.send_date = s.send_date
    LEFT JOIN responding p ON p.customer_id = c.customer_id AND p.send_date = s.send_date
)
SELECT audience, received, COUNT(*) AS customer_sends, COUNT(*) FILTER (responded) AS responders,
    ROUND(COUNT(*) FILTER (responded) * 100.0 / COUNT(*) + 1e-9, 2)::DECIMAL(18,2) AS response_rate_pct
FROM pairs GROUP BY ALL
