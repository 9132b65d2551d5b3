-- Valid changes, one per change_id: action trimmed and lower-cased, add or remove, known target.
WITH one AS (SELECT DISTINCT ON (change_id) * FROM link_changes ORDER BY change_id),
c AS (SELECT change_id, src, dst, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
             changed_at, received_at FROM one)
SELECT * FROM c WHERE action IN ('add', 'remove') AND dst IS NOT NULL
