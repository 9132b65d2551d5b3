-- Links into each page of the raw crawl and the number of distinct linking pages.
WITH nodes AS (SELECT src AS node FROM web_links UNION SELECT dst FROM web_links WHERE dst IS NOT NULL),
ins AS (SELECT dst AS node, count(*) AS in_degree, count(DISTINCT src) AS distinct_sources
        FROM web_links WHERE dst IS NOT NULL GROUP BY dst)
SELECT n.node, coalesce(i.in_degree, 0) AS in_degree, coalesce(i.distinct_sources, 0) AS distinct_sources
FROM nodes n LEFT JOIN ins i ON n.node = i.node
