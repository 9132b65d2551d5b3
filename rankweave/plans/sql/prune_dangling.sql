-- Edges left after ten dead-end pruning rounds, one row per occurrence.
-- Unrolled as materialised CTEs over the view web_links(src, dst, seen_at, anchor).
WITH
e0 AS MATERIALIZED (SELECT src, dst FROM web_links WHERE dst IS NOT NULL),
e1 AS MATERIALIZED (SELECT * FROM e0 WHERE dst IN (SELECT src FROM e0)),
e2 AS MATERIALIZED (SELECT * FROM e1 WHERE dst IN (SELECT src FROM e1)),
e3 AS MATERIALIZED (SELECT * FROM e2 WHERE dst IN (SELECT src FROM e2)),
e4 AS MATERIALIZED (SELECT * FROM e3 WHERE dst IN (SELECT src FROM e3)),
e5 AS MATERIALIZED (SELECT * FROM e4 WHERE dst IN (SELECT src FROM e4)),
e6 AS MATERIALIZED (SELECT * FROM e5 WHERE dst IN (SELECT src FROM e5)),
e7 AS MATERIALIZED (SELECT * FROM e6 WHERE dst IN (SELECT src FROM e6)),
e8 AS MATERIALIZED (SELECT * FROM e7 WHERE dst IN (SELECT src FROM e7)),
e9 AS MATERIALIZED (SELECT * FROM e8 WHERE dst IN (SELECT src FROM e8)),
e10 AS MATERIALIZED (SELECT * FROM e9 WHERE dst IN (SELECT src FROM e9))
SELECT src, dst FROM e10
