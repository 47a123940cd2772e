-- Every stream record with its type and id, or with its error.
WITH compacted AS (SELECT *, regexp_replace(data, '[ \t\n\v\f\r]', '', 'g') AS compact FROM ${trigger_stream}),
texts AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(compact, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN TRY(decode(from_base64(compact))) END AS text
    FROM compacted
),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
),
members AS (
    SELECT batch_id, pos, member.key, member.id,
           CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS value
    FROM objects, json_each(object) member
),
fields AS (
    SELECT batch_id, pos,
           last(value ORDER BY id) FILTER (key = 'processing_id_type') AS id_type,
           last(value ORDER BY id) FILTER (key = 'processing_id') AS id_text
    FROM members GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'undecodable'
                   WHEN id_type IS NULL OR id_text IS NULL THEN 'bad_field'
                   WHEN id_type NOT IN ('li_code', 'flight_id', 'import_id') THEN 'unknown_type'
                   WHEN id_type = 'import_id' AND NOT regexp_full_match(id_text, '[0-9]{1,18}') THEN 'bad_import_id'
              END AS error
    FROM objects LEFT JOIN fields USING (batch_id, pos)
)
SELECT row_number() OVER (ORDER BY batch_id, pos) AS seq, batch_id, pos, received_at, arrived_at, data,
       CASE WHEN error IS NULL THEN id_type END AS processing_id_type,
       CASE WHEN error IS NULL THEN id_text END AS processing_id,
       error
FROM judged
