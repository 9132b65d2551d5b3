-- Well-formed edge-list lines as (src, dst) text: tab split when the line has a tab, else single spaces.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM edge_lines ORDER BY file_name, line_no),
f AS (SELECT CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE string_split(line, ' ') END AS f FROM l)
SELECT f[1] AS src, f[2] AS dst FROM f WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
