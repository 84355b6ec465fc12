WITH split AS (
    SELECT edition, line_id, row_number() OVER (PARTITION BY edition ORDER BY line_id) AS line_no,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
        END AS parts
    FROM zone_lines
    WHERE replace(raw_line, ' ', '') <> ''
), headings AS (
    SELECT edition, lower(unnest(parts)) AS heading, generate_subscripts(parts, 1) AS place
    FROM split
    WHERE line_no = 1
), editions AS (
    SELECT edition, min(place) FILTER (heading = 'locationid') AS id_at,
        min(place) FILTER (heading = 'zone') AS zone_at
    FROM headings
    GROUP BY edition
    HAVING count_if(heading = 'locationid') = 1 AND count_if(heading = 'zone') = 1
), entries AS (
    SELECT edition, try_cast(parts[id_at] AS BIGINT) AS locationid, count(*) AS n_lines,
        last(parts[zone_at] ORDER BY line_id) AS zone
    FROM split JOIN editions USING (edition)
    WHERE line_no > 1 AND regexp_full_match(parts[id_at], '[0-9]{1,18}')
    GROUP BY ALL
), ids AS (
    SELECT edition, locationid FROM entries UNION SELECT edition, locationid FROM editions, zones
)
SELECT ids.edition, ids.locationid, coalesce(e.n_lines, 0) AS n_lines,
    z.zone AS old_zone, e.zone AS new_zone,
    CASE WHEN z.locationid IS NULL THEN 'added' WHEN e.locationid IS NULL THEN 'omitted'
        WHEN z.zone IS DISTINCT FROM e.zone THEN 'renamed' ELSE 'same' END AS change,
    count(dolocationid) AS n_trips,
    count(*) FILTER (old_origin.zone <> z.zone) AS n_cross_old,
    count(*) FILTER (new_origin.zone <> e.zone) AS n_cross_new
FROM ids
LEFT JOIN zones z ON z.locationid = ids.locationid
LEFT JOIN entries e ON e.edition = ids.edition AND e.locationid = ids.locationid
LEFT JOIN $clean t ON dolocationid = ids.locationid
LEFT JOIN zones old_origin ON old_origin.locationid = pulocationid
LEFT JOIN entries new_origin
    ON new_origin.edition = ids.edition AND new_origin.locationid = pulocationid
GROUP BY ALL
