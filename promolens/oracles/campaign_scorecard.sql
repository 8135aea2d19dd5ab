WITH sends AS (SELECT *, ROW_NUMBER() OVER () AS rid FROM clean_email_campaigns),
m AS (
    SELECT e.rid, e.campaign_id, e.campaign_name, e.send_date, e.cost, e.delivered, COUNT(t.transaction_id) AS matched,
        COALESCE(SUM(t.net_revenue), 0) AS revenue
    FROM sends e LEFT JOIN clean_customer_transactions t ON t.campaign_reference = e.campaign_id
    GROUP BY e.rid, e.campaign_id, e.campaign_name, e.send_date, e.cost, e.delivered
),
active AS (SELECT send_date FROM clean_email_campaigns WHERE delivered > 0),
c AS (
    SELECT m.*, CASE WHEN m.delivered > 0 THEN (SELECT COUNT(*) FROM active a
        WHERE (m.send_date IS NULL AND a.send_date IS NULL) OR a.send_date BETWEEN m.send_date - 30 AND m.send_date) END AS s30
    FROM m
)
SELECT campaign_id, campaign_name, send_date, cost, matched::BIGINT AS matched_transactions,
    ROUND(revenue, 2)::DECIMAL(38,2) AS revenue,
    ROUND(revenue / NULLIF(cost, 0) + sign(revenue) * 1e-9, 2)::DECIMAL(38,2) AS roas,
    CASE WHEN cost < 500 THEN 'Low Spend (<$500)' WHEN cost < 1000 THEN 'Medium Spend ($500-$1K)'
         WHEN cost < 2000 THEN 'High Spend ($1K-$2K)' ELSE 'Very High Spend (>$2K)' END AS spend_bucket,
    s30::BIGINT AS sends_past_30_days,
    CASE WHEN s30 IS NULL THEN NULL WHEN s30 >= 15 THEN 'High Frequency Period (15+)'
         WHEN s30 >= 10 THEN 'Medium Frequency Period (10-14)' WHEN s30 >= 5 THEN 'Low Frequency Period (5-9)'
         ELSE 'Very Low Frequency (<5)' END AS frequency_context
FROM c
