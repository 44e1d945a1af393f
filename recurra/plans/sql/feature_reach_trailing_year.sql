-- Usage rows and distinct customers per feature over each month and the eleven before it.
WITH months AS (
  SELECT CAST(g.m AS DATE) AS m FROM (SELECT date_trunc('month', MIN(event_date)) AS a, MAX(event_date) AS b FROM usage_events),
         generate_series(a, b, INTERVAL 1 MONTH) AS g(m)
)
SELECT strftime(m, '%Y-%m'), feature_used, COUNT(*), COUNT(DISTINCT customer_id)
FROM months JOIN usage_events ON event_date >= m - INTERVAL 11 MONTH AND event_date < m + INTERVAL 1 MONTH GROUP BY 1, 2
