WITH g AS (
    SELECT platform, post_type, COUNT(DISTINCT post_id) AS posts, COALESCE(SUM(impressions), 0)::BIGINT AS impressions,
        COALESCE(SUM(total_engagement), 0)::BIGINT AS engagement, COALESCE(SUM(link_clicks), 0)::BIGINT AS link_clicks
    FROM clean_social_media_organic GROUP BY platform, post_type
)
SELECT *, ROUND(engagement * 100 / NULLIF(impressions, 0) + 1e-9, 2)::DECIMAL(38,2) AS engagement_rate_pct,
    ROUND(link_clicks * 100 / NULLIF(impressions, 0) + 1e-9, 2)::DECIMAL(38,2) AS link_click_rate_pct,
    RANK() OVER (ORDER BY engagement / NULLIF(impressions, 0) DESC NULLS LAST)::INTEGER AS engagement_rank
FROM g
