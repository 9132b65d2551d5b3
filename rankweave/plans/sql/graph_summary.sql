-- One-row profile of the raw crawl graph.
WITH e AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
nodes AS (SELECT src AS node FROM web_links UNION SELECT dst FROM e)
SELECT
  (SELECT count(*) FROM web_links) AS rows,
  (SELECT count(*) FROM web_links WHERE dst IS NULL) AS null_dst,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM nodes) AS nodes,
  (SELECT count(*) FROM (SELECT DISTINCT dst FROM e WHERE dst NOT IN (SELECT src FROM web_links))) AS dangling,
  (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM e GROUP BY src)) AS max_out_degree,
  (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM e GROUP BY dst)) AS max_in_degree
