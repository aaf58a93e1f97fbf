-- Active accounts without password hash and deletion time.
SELECT user_id, email, first_name, last_name, date_of_birth, gender, created_at, updated_at
FROM users WHERE deleted_at IS NULL
