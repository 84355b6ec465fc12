WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), logs AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, md5(text)) AS messages
    FROM turns
    GROUP BY conv_id
), distinct_logs AS (
    SELECT messages, min(conv_id) AS conv_id, count(*) AS n_copies FROM logs GROUP BY messages
), beginnings AS (
    SELECT unnest([messages[:n] FOR n IN range(1, len(messages))]) AS messages FROM distinct_logs
)
SELECT conv_id, 0::BIGINT AS part, len(messages) AS n_turns, n_copies,
       array_to_string([
           '<|im_start|>' || regexp_replace(m[1] || chr(10) || m[2], '<(\|im_(start|end)\|>)', '< \1', 'g')
               || '<|im_end|>' || chr(10)
           FOR m IN messages], '') AS text
FROM distinct_logs ANTI JOIN beginnings USING (messages)
