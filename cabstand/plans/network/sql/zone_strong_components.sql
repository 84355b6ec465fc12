WITH RECURSIVE routes AS (
    SELECT pulocationid AS src, dolocationid AS dst,
        50 * count(*) >= sum(count(*)) OVER (PARTITION BY pulocationid) AS is_major
    FROM $clean
    WHERE pulocationid <> dolocationid
    GROUP BY 1, 2
), reached (origin, node) AS (
    SELECT node, node FROM (SELECT unnest([src, dst]) AS node FROM routes)
    UNION
    SELECT origin, dst FROM reached JOIN routes ON node = src WHERE is_major
)
SELECT there.origin AS locationid, min(there.node) AS component_id, count(*) AS component_size
FROM reached there
JOIN reached back ON back.origin = there.node AND back.node = there.origin
GROUP BY 1
