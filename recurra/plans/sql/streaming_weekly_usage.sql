-- Weekly usage from reports within 14 days after their week's Sunday, each event_id once (earliest load).
WITH u AS (
  SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM usage_events
), a AS (
  SELECT * FROM u WHERE CAST(loaded_at AS DATE) <= week_start + 20
), f AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM a) WHERE rn = 1
)
SELECT customer_id, week_start, COUNT(*) AS events, SUM(login_count) AS logins,
       MAX(active_users_count) AS max_active_users
FROM f
GROUP BY 1, 2
