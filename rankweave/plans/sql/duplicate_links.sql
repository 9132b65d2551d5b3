-- Links seen more than once, and how many of those rows repeat another exactly.
SELECT src, dst, count(*) AS copies,
       count(*) - count(DISTINCT {'s': seen_at, 'a': anchor}) AS exact_copies
FROM web_links WHERE dst IS NOT NULL
GROUP BY src, dst HAVING count(*) >= 2
