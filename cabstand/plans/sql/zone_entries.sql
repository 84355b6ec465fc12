-- The entries of the lookup's editions: four text fields, and the id as a number if it is one.
WITH body AS (
    SELECT * FROM zone_lines
    WHERE replace(raw_line, ' ', '') <> ''
    QUALIFY row_number() OVER (PARTITION BY edition ORDER BY line_id) > 1
), split AS (
    SELECT edition, line_id,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
        END AS parts
    FROM body
)
SELECT edition, line_id, parts[1] AS id_text,
    if(regexp_full_match(parts[1], '[0-9]{1,18}'), try_cast(parts[1] AS BIGINT), NULL)
        AS locationid,
    parts[2] AS borough, parts[3] AS zone, parts[4] AS service_zone
FROM split
