-- Accounts linked transitively by normalised email or by name and birth date.
WITH RECURSIVE n AS (
  SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
         lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
         lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l, date_of_birth AS d
  FROM users),
edge AS (
  SELECT a.user_id AS a, b.user_id AS b FROM n a JOIN n b
    ON a.user_id <> b.user_id AND ((a.e = b.e) OR (a.f = b.f AND a.l = b.l AND a.d = b.d))),
reach(a, b) AS (SELECT a, b FROM edge UNION SELECT r.a, e.b FROM reach r JOIN edge e ON r.b = e.a),
c AS (SELECT a AS user_id, LEAST(a, MIN(b)) AS cluster_id FROM reach GROUP BY a)
SELECT user_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
