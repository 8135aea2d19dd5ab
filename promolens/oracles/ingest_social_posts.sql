SELECT * FROM clean_social_media_organic
