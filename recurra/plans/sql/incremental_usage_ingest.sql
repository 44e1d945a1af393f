-- Clean usage: known customers, one row per event_id (earliest load), repaired.
WITH k AS (
  SELECT u.* FROM usage_events u WHERE u.customer_id IN (SELECT customer_id FROM customers)
), f AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM k) WHERE rn = 1
)
SELECT event_id, customer_id, event_date, COALESCE(feature_used, 'Unspecified') AS feature_used,
       CASE WHEN active_users_count < 0 THEN 0 ELSE active_users_count END AS active_users_count,
       CASE WHEN login_count < 0 THEN 0 ELSE login_count END AS login_count,
       loaded_at
FROM f
