SELECT a.*, r.line_no AS line_no_reg, user_registration_id, username, r.email AS email_reg, first_name,
       last_name, registration_date, r.received_at AS received_at_reg
FROM accounts a LEFT JOIN registrations r ON r.user_id IS NOT DISTINCT FROM a.user_id
