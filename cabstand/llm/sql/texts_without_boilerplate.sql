WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS stripped FROM numbered
), widespread AS (
    SELECT stripped, true AS is_cut
    FROM (SELECT DISTINCT stripped, source FROM lines WHERE stripped != '')
    GROUP BY stripped
    HAVING count(*) >= 10
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') AS text,
           count(*) FILTER (stripped != '') AS n_lines,
           count(is_cut) AS n_removed
    FROM lines LEFT JOIN widespread USING (stripped)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
