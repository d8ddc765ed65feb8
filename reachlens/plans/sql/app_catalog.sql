-- Each distinct catalogue listing with its category levels and life stage (left joins).
SELECT m.bundle, m.app_level_id, m.app_lifestage_id, l.app_l1_name, l.app_l2_name, l.app_l3_name,
       s.lifestage_name, s.lifestage_type, s.lifestage_status
FROM (SELECT DISTINCT * FROM app_master) m
LEFT JOIN app_levels l USING (app_level_id) LEFT JOIN app_lifestages s USING (app_lifestage_id)
