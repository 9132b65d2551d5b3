-- The crawl's distinct links after applying the latest valid change of each pair.
WITH one AS (SELECT DISTINCT ON (change_id) * FROM link_changes ORDER BY change_id),
c AS (SELECT change_id, src, dst, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, changed_at
      FROM one WHERE dst IS NOT NULL),
v AS (SELECT * FROM c WHERE action IN ('add', 'remove')),
latest AS (SELECT src, dst, arg_max(action, (changed_at, change_id)) AS action FROM v GROUP BY src, dst),
base AS (SELECT DISTINCT src, dst FROM web_links WHERE dst IS NOT NULL)
SELECT coalesce(b.src, l.src) AS src, coalesce(b.dst, l.dst) AS dst
FROM base b FULL OUTER JOIN latest l ON b.src = l.src AND b.dst = l.dst
WHERE coalesce(l.action = 'add', b.src IS NOT NULL)
