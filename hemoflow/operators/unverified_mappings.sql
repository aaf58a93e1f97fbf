-- Mappings no user has confirmed.
SELECT * FROM biomarker_mappings WHERE user_verified = false
