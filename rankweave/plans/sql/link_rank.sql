-- Ten rank updates at damping 0.15 after ten pruning rounds.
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
e10 AS MATERIALIZED (SELECT * FROM e9 WHERE dst IN (SELECT src FROM e9)),
deg AS MATERIALIZED (SELECT src, CAST(count(*) AS DOUBLE) AS d FROM e10 GROUP BY src),
nodes AS MATERIALIZED (SELECT src AS node FROM e10 UNION SELECT dst FROM e10),
r0 AS MATERIALIZED (SELECT node, CAST(1.0 AS DOUBLE) AS rank FROM nodes),
r1 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r0 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r2 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r1 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r3 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r2 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r4 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r3 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r5 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r4 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r6 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r5 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r7 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r6 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r8 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r7 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r9 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r8 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node),
r10 AS MATERIALIZED (SELECT n.node, CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) * coalesce(s.s, CAST(0 AS DOUBLE)) AS rank FROM nodes n LEFT JOIN (SELECT e.dst AS node, sum(r.rank / deg.d) AS s FROM e10 e JOIN r9 r ON e.src = r.node JOIN deg ON deg.src = e.src GROUP BY e.dst) s ON n.node = s.node)
SELECT node, rank FROM r10
