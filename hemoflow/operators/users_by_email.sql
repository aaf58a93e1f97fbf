-- Accounts whose email equals an erasure request's email exactly.
SELECT r.request_id, u.user_id, u.email, u.first_name, u.last_name, u.deleted_at
FROM erasure_requests r JOIN users u ON u.email = r.email
