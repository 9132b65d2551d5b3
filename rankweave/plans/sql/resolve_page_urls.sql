-- Latest address per page (ties: smallest url), trimmed, with its lower-cased host.
WITH latest AS (
  SELECT node_id, url, row_number() OVER (PARTITION BY node_id ORDER BY first_seen DESC, url ASC) AS r
  FROM page_urls),
t AS (SELECT node_id, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url FROM latest WHERE r = 1)
SELECT node_id, url,
       CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '^.*?://([^/?]*)', 1)) END AS host
FROM t
