-- How many pages have each out-degree and each in-degree, zeros included.
WITH e AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
nodes AS (SELECT src AS node FROM web_links UNION SELECT dst FROM e),
outs AS (SELECT src AS node, count(*) AS c FROM e GROUP BY src),
ins AS (SELECT dst AS node, count(*) AS c FROM e GROUP BY dst),
d AS (SELECT 'out' AS kind, coalesce(o.c, 0) AS degree FROM nodes n LEFT JOIN outs o ON n.node = o.node
      UNION ALL
      SELECT 'in' AS kind, coalesce(i.c, 0) AS degree FROM nodes n LEFT JOIN ins i ON n.node = i.node)
SELECT kind, degree, count(*) AS nodes FROM d GROUP BY kind, degree
