-- Correlation of each series' daily changes with those of every other up to 10 dates later.
WITH dates AS (
  SELECT panel_id, fecha, row_number() OVER (PARTITION BY panel_id ORDER BY fecha) AS n
  FROM (SELECT DISTINCT panel_id, fecha FROM panel_target WHERE panel_id IS NOT NULL AND fecha IS NOT NULL)
),
levels AS (
  SELECT d.panel_id, d.n, s.series, max(s.valor) AS v
  FROM {{stored_cells}} s JOIN dates d USING (panel_id, fecha) WHERE isfinite(s.valor) GROUP BY ALL
),
changes AS MATERIALIZED (
  SELECT a.panel_id, a.series, a.n, (a.v - b.v) / b.v AS change
  FROM levels a JOIN levels b ON a.panel_id = b.panel_id AND a.series = b.series AND a.n = b.n + 1
  WHERE b.v <> 0
)
SELECT a.panel_id, a.series AS leader, b.series AS follower, (b.n - a.n)::INT AS lag, count(*) AS pairs,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.panel_id = b.panel_id AND a.series <> b.series
  AND b.n BETWEEN a.n AND a.n + 10
GROUP BY a.panel_id, leader, follower, lag
