-- Per UTC day of change: valid changes, those over an hour late, and the largest delay in seconds.
WITH one AS (SELECT DISTINCT ON (change_id) * FROM link_changes ORDER BY change_id),
v AS (SELECT changed_at, received_at FROM one
      WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('add', 'remove') AND dst IS NOT NULL),
d AS (SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM v)
SELECT day, count(*) AS changes, sum(CASE WHEN delay > 3600 THEN 1 ELSE 0 END) AS late,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
