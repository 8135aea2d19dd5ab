SELECT * FROM clean_paid_ads
