-- Decoded visits in DuckDB SQL: one row per distinct topic position, with the
-- five payload fields typed as the wire-format rules say. Used as the first
-- step of the reference SQL of the jobs that read visits.
visits AS (
  SELECT topic_partition, topic_offset, broker_time,
         CASE WHEN json_type(j, '$.id_user') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.id_user' AS BIGINT) END AS id_user,
         CASE WHEN json_type(j, '$.id_video') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.id_video' AS BIGINT) END AS id_video,
         CASE WHEN json_type(j, '$.id_device') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.id_device' AS BIGINT) END AS id_device,
         CASE WHEN json_type(j, '$.id_location') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.id_location' AS BIGINT) END AS id_location,
         CASE
           WHEN json_type(j, '$.visit_date') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.visit_date',
                      '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN CASE WHEN regexp_matches(j ->> '$.visit_date', '(Z|[+-]\d{2}:\d{2})$')
                       THEN TRY_CAST(j ->> '$.visit_date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                       ELSE TRY_CAST(replace(j ->> '$.visit_date', 'T', ' ') AS TIMESTAMP) END
           WHEN json_type(j, '$.visit_date') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND abs(TRY_CAST(j ->> '$.visit_date' AS DOUBLE)) < 253402300800
             THEN make_timestamp(CAST(round(CAST(j ->> '$.visit_date' AS DOUBLE) * 1000000) AS BIGINT))
         END AS visit_date
  FROM (
    SELECT topic_partition, topic_offset, broker_time,
           CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                     AND NOT regexp_matches(s, '(NaN|Infinity)|,\s*[}\]]')
                THEN s::JSON END AS j
    FROM (
      SELECT topic_partition, topic_offset, broker_time,
             CASE WHEN octet_length(payload) > 0 THEN TRY(decode(payload)) END AS s
      FROM (SELECT DISTINCT topic_partition, topic_offset, broker_time, payload FROM visit_messages)
    )
  )
)
