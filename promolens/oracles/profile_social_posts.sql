SELECT 'Clean Social Media' AS table_name, COUNT(*)::BIGINT AS total_rows, COUNT(DISTINCT platform)::BIGINT AS unique_platforms,
    AVG(engagement_rate_pct)::DOUBLE AS avg_engagement_rate, MIN(post_date) AS earliest_date, MAX(post_date) AS latest_date
FROM clean_social_media_organic
