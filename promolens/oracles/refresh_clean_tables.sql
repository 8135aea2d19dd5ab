WITH c AS (
    SELECT 'clean_email_campaigns' AS t, (SELECT COUNT(*) FROM staging_email_campaigns) AS r, (SELECT COUNT(*) FROM clean_email_campaigns) AS w
    UNION ALL SELECT 'clean_paid_ads', (SELECT COUNT(*) FROM staging_paid_ads), (SELECT COUNT(*) FROM clean_paid_ads)
    UNION ALL SELECT 'clean_social_media_organic', (SELECT COUNT(*) FROM staging_social_media_organic), (SELECT COUNT(*) FROM clean_social_media_organic)
    UNION ALL SELECT 'clean_customer_transactions', (SELECT COUNT(*) FROM staging_customer_transactions), (SELECT COUNT(*) FROM clean_customer_transactions)
    UNION ALL SELECT 'clean_customer_master', (SELECT COUNT(*) FROM staging_customer_master), (SELECT COUNT(*) FROM clean_customer_master)
)
SELECT t AS table_name, r::BIGINT AS rows_read, w::BIGINT AS rows_written, (r - w)::BIGINT AS rows_dropped FROM c
