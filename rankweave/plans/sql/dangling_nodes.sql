-- Pages linked to that have no link with a target of their own.
SELECT DISTINCT dst AS node FROM web_links
WHERE dst IS NOT NULL AND dst NOT IN (SELECT src FROM web_links WHERE dst IS NOT NULL)
