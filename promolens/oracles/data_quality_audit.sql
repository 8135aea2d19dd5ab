-- Per raw column: missing, blank, padded, unparseable and rule-breaking values.
SELECT 'staging_email_campaigns' AS table_name, 'campaign_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE campaign_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_id) <> '' AND campaign_id <> TRIM(campaign_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'campaign_name' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE campaign_name IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_name) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_name) <> '' AND campaign_name <> TRIM(campaign_name))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'send_date' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE send_date IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(send_date) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(send_date) <> '' AND send_date <> TRIM(send_date))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(send_date) <> '' AND (CASE WHEN regexp_full_match(send_date, '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(send_date, '%Y-%m-%d')::DATE WHEN regexp_full_match(send_date, '\d{2}/\d{2}/\d{4}') THEN TRY_STRPTIME(send_date, '%m/%d/%Y')::DATE WHEN regexp_full_match(send_date, '\d{2}-\d{2}-\d{4}') THEN TRY_STRPTIME(send_date, '%d-%m-%Y')::DATE END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'emails_sent' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE emails_sent IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(emails_sent) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(emails_sent) <> '' AND emails_sent <> TRIM(emails_sent))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(emails_sent) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(emails_sent), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'delivered' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE delivered IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(delivered) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(delivered) <> '' AND delivered <> TRIM(delivered))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(delivered) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(delivered), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (COUNT(*) FILTER (WHERE TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(delivered), '') AS DECIMAL(38,10))) AS INTEGER) > TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(emails_sent), '') AS DECIMAL(38,10))) AS INTEGER)))::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'opens' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE opens IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(opens) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(opens) <> '' AND opens <> TRIM(opens))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(opens) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(opens), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (COUNT(*) FILTER (WHERE TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(opens), '') AS DECIMAL(38,10))) AS INTEGER) > COALESCE(TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(delivered), '') AS DECIMAL(38,10))) AS INTEGER), TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(emails_sent), '') AS DECIMAL(38,10))) AS INTEGER))))::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'clicks' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE clicks IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(clicks) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(clicks) <> '' AND clicks <> TRIM(clicks))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(clicks) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(clicks), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (COUNT(*) FILTER (WHERE TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(clicks), '') AS DECIMAL(38,10))) AS INTEGER) > COALESCE(TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(opens), '') AS DECIMAL(38,10))) AS INTEGER), 0)))::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'unsubscribes' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE unsubscribes IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(unsubscribes) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(unsubscribes) <> '' AND unsubscribes <> TRIM(unsubscribes))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(unsubscribes) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(unsubscribes), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_email_campaigns' AS table_name, 'cost' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE cost IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(cost) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(cost) <> '' AND cost <> TRIM(cost))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(cost) <> '' AND (TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(cost), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_email_campaigns
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'ad_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE ad_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(ad_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(ad_id) <> '' AND ad_id <> TRIM(ad_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'date' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE date IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(date) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(date) <> '' AND date <> TRIM(date))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(date) <> '' AND (CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')::DATE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{4}') THEN TRY_STRPTIME(date, '%m-%d-%Y')::DATE END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'platform' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE platform IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(platform) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(platform) <> '' AND platform <> TRIM(platform))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'ad_type' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE ad_type IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(ad_type) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(ad_type) <> '' AND ad_type <> TRIM(ad_type))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'impressions' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE impressions IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(impressions) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(impressions) <> '' AND impressions <> TRIM(impressions))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(impressions) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(impressions), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'clicks' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE clicks IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(clicks) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(clicks) <> '' AND clicks <> TRIM(clicks))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(clicks) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(clicks), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'spend' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE spend IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(spend) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(spend) <> '' AND spend <> TRIM(spend))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(spend) <> '' AND (TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(spend), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'revenue' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE revenue IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(revenue) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(revenue) <> '' AND revenue <> TRIM(revenue))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(revenue) <> '' AND (TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(CASE WHEN TRIM(revenue) LIKE '$%' THEN SUBSTRING(TRIM(revenue), 2) ELSE TRIM(revenue) END), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_paid_ads' AS table_name, 'conversions' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE conversions IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(conversions) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(conversions) <> '' AND conversions <> TRIM(conversions))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(conversions) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(conversions), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_paid_ads
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'post_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE post_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(post_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(post_id) <> '' AND post_id <> TRIM(post_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'post_date' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE post_date IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(post_date) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(post_date) <> '' AND post_date <> TRIM(post_date))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(post_date) <> '' AND (CASE WHEN regexp_full_match(TRIM(post_date), '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(TRIM(post_date), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(post_date), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN TRY_STRPTIME(SUBSTRING(TRIM(post_date), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(post_date), '\d{2}/\d{2}/\d{4}') THEN TRY_STRPTIME(TRIM(post_date), '%m/%d/%Y')::DATE WHEN regexp_full_match(TRIM(post_date), '[A-Za-z]+ \d{1,2}, \d{4}') THEN TRY_STRPTIME(TRIM(post_date), '%B %d, %Y')::DATE END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'platform' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE platform IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(platform) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(platform) <> '' AND platform <> TRIM(platform))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'post_type' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE post_type IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(post_type) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(post_type) <> '' AND post_type <> TRIM(post_type))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'impressions' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE impressions IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(impressions) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(impressions) <> '' AND impressions <> TRIM(impressions))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(impressions) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(impressions), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'engagement_string' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE engagement_string IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(engagement_string) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(engagement_string) <> '' AND engagement_string <> TRIM(engagement_string))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(engagement_string) <> '' AND (CASE WHEN regexp_extract(engagement_string, 'likes:(\d+)', 1) <> '' OR regexp_extract(engagement_string, 'comments:(\d+)', 1) <> '' OR regexp_extract(engagement_string, 'shares:(\d+)', 1) <> '' THEN 1 END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'likes' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE likes IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(likes) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(likes) <> '' AND likes <> TRIM(likes))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(likes) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(likes), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'comments' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE comments IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(comments) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(comments) <> '' AND comments <> TRIM(comments))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(comments) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(comments), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'shares' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE shares IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(shares) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(shares) <> '' AND shares <> TRIM(shares))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(shares) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(shares), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_social_media_organic' AS table_name, 'link_clicks' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE link_clicks IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(link_clicks) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(link_clicks) <> '' AND link_clicks <> TRIM(link_clicks))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(link_clicks) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(link_clicks), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_social_media_organic
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'transaction_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(transaction_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(transaction_id) <> '' AND transaction_id <> TRIM(transaction_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'customer_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(customer_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(customer_id) <> '' AND customer_id <> TRIM(customer_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'transaction_date' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(transaction_date) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(transaction_date) <> '' AND transaction_date <> TRIM(transaction_date))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(transaction_date) <> '' AND (CASE WHEN regexp_full_match(TRIM(transaction_date), '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(TRIM(transaction_date), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(transaction_date), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN TRY_STRPTIME(SUBSTRING(TRIM(transaction_date), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(transaction_date), '\d{2}/\d{2}/\d{4}') THEN TRY_STRPTIME(TRIM(transaction_date), '%m/%d/%Y')::DATE WHEN regexp_full_match(TRIM(transaction_date), '[A-Za-z]+ \d{1,2}, \d{4}') THEN TRY_STRPTIME(TRIM(transaction_date), '%B %d, %Y')::DATE END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'order_value' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE order_value IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(order_value) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(order_value) <> '' AND order_value <> TRIM(order_value))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(order_value) <> '' AND (TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(order_value), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'items_purchased' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE items_purchased IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(items_purchased) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(items_purchased) <> '' AND items_purchased <> TRIM(items_purchased))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(items_purchased) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(items_purchased), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'referral_source' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE referral_source IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(referral_source) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(referral_source) <> '' AND referral_source <> TRIM(referral_source))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'campaign_reference' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE campaign_reference IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_reference) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(campaign_reference) <> '' AND campaign_reference <> TRIM(campaign_reference))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_transactions' AS table_name, 'discount_applied' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE discount_applied IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(discount_applied) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(discount_applied) <> '' AND discount_applied <> TRIM(discount_applied))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(discount_applied) <> '' AND (TRY_CAST(ROUND(TRY_CAST(NULLIF(TRIM(discount_applied), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_transactions
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'customer_id' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(customer_id) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(customer_id) <> '' AND customer_id <> TRIM(customer_id))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'signup_date' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE signup_date IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(signup_date) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(signup_date) <> '' AND signup_date <> TRIM(signup_date))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(signup_date) <> '' AND (CASE WHEN regexp_full_match(TRIM(signup_date), '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(TRIM(signup_date), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(signup_date), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?') THEN TRY_STRPTIME(SUBSTRING(TRIM(signup_date), 1, 10), '%Y-%m-%d')::DATE WHEN regexp_full_match(TRIM(signup_date), '\d{2}/\d{2}/\d{4}') THEN TRY_STRPTIME(TRIM(signup_date), '%m/%d/%Y')::DATE WHEN regexp_full_match(TRIM(signup_date), '[A-Za-z]+ \d{1,2}, \d{4}') THEN TRY_STRPTIME(TRIM(signup_date), '%B %d, %Y')::DATE END) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'age' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE age IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(age) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(age) <> '' AND age <> TRIM(age))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(age) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(age), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (COUNT(*) FILTER (WHERE TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(age), '') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL AND NOT (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(age), '') AS DECIMAL(38,10))) AS INTEGER) BETWEEN 18 AND 100)))::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'state' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE state IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(state) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(state) <> '' AND state <> TRIM(state))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'customer_segment' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE customer_segment IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(customer_segment) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(customer_segment) <> '' AND customer_segment <> TRIM(customer_segment))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'email_opt_in' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE email_opt_in IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(email_opt_in) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(email_opt_in) <> '' AND email_opt_in <> TRIM(email_opt_in))::BIGINT AS padded_values,
    (0)::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
UNION ALL
SELECT 'staging_customer_master' AS table_name, 'lifetime_orders' AS column_name, COUNT(*)::BIGINT AS rows,
    COUNT(*) FILTER (WHERE lifetime_orders IS NULL)::BIGINT AS null_values,
    COUNT(*) FILTER (WHERE TRIM(lifetime_orders) = '')::BIGINT AS blank_values,
    COUNT(*) FILTER (WHERE TRIM(lifetime_orders) <> '' AND lifetime_orders <> TRIM(lifetime_orders))::BIGINT AS padded_values,
    (COUNT(*) FILTER (WHERE TRIM(lifetime_orders) <> '' AND (TRY_CAST(FLOOR(TRY_CAST(NULLIF(TRIM(lifetime_orders), '') AS DECIMAL(38,10))) AS INTEGER)) IS NULL))::BIGINT AS unparseable_values, (0)::BIGINT AS invalid_values
FROM staging_customer_master
