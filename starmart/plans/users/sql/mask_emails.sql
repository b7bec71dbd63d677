WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
SELECT line_no, user_registration_id, email_masked,
       coalesce(email NOT LIKE '%@%' OR translate(split_part(email, '@', 1), capitals, lower(capitals))
                                        = translate(username, capitals, lower(capitals)), false) AS exposed
FROM registrations, letters
