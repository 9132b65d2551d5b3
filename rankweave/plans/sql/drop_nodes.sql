-- Links left after removing every link that touches a current dead end.
WITH e AS (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
dead AS (SELECT DISTINCT dst AS node FROM e WHERE dst NOT IN (SELECT src FROM e))
SELECT src, dst FROM e
WHERE src NOT IN (SELECT node FROM dead) AND dst NOT IN (SELECT node FROM dead)
