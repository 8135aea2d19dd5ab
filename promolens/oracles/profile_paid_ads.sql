SELECT 'Clean Paid Ads' AS table_name, COUNT(*)::BIGINT AS total_rows, COUNT(DISTINCT platform)::BIGINT AS unique_platforms,
    MIN(ad_date) AS earliest_date, MAX(ad_date) AS latest_date FROM clean_paid_ads
