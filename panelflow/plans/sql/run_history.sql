-- Each panel's runs by outcome, last committed and last run dates, rows written.
SELECT panel_id, count(*) AS runs, count(*) FILTER (WHERE state = 'committed') AS committed,
       count(*) FILTER (WHERE state = 'failed') AS failed, count(*) FILTER (WHERE state = 'started') AS started,
       max(run_date) FILTER (WHERE state = 'committed') AS last_committed, max(run_date) AS last_run,
       CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written
FROM load_log GROUP BY panel_id
