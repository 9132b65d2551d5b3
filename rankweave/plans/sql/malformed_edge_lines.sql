-- Edge-list lines that are not an edge, with the reason.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM edge_lines ORDER BY file_name, line_no),
f AS (SELECT file_name, line_no, line,
             CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9)) ELSE string_split(line, ' ') END AS f FROM l)
SELECT file_name, line_no, line, CASE WHEN len(f) < 2 THEN 'fields' ELSE 'empty' END AS reason
FROM f WHERE len(f) < 2 OR f[1] = '' OR f[2] = ''
