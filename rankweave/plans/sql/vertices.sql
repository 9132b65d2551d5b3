-- Every page of the crawl graph once: sources, and targets that are known.
SELECT src AS node FROM web_links
UNION
SELECT dst AS node FROM web_links WHERE dst IS NOT NULL
