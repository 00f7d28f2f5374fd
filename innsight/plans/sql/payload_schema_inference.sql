WITH objects AS (
  SELECT landed_ts, body FROM landed_payloads
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
fields AS (
  SELECT o.landed_ts, k.key AS field, json_type(o.body, '$."' || replace(k.key, '"', '\"') || '"') AS kind
  FROM objects o, unnest(json_keys(o.body)) AS k(key)
),
kinds AS (
  SELECT field,
         count(*) AS files_with_field,
         count(*) FILTER (WHERE kind <> 'NULL') AS non_null_files,
         min(landed_ts) AS first_landed_ts,
         count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'HUGEINT')) AS n_int,
         count(*) FILTER (WHERE kind = 'DOUBLE') AS n_dec,
         count(*) FILTER (WHERE kind = 'BOOLEAN') AS n_bool,
         count(*) FILTER (WHERE kind NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN', 'NULL')) AS n_other
  FROM fields GROUP BY field
)
SELECT field,
       CASE WHEN n_other > 0 THEN 'string'
            WHEN n_bool > 0 AND n_int + n_dec > 0 THEN 'string'
            WHEN n_dec > 0 THEN 'double'
            WHEN n_int > 0 THEN 'bigint'
            WHEN n_bool > 0 THEN 'boolean'
            ELSE 'string' END AS spark_type,
       CAST(files_with_field AS BIGINT) AS files_with_field,
       CAST(non_null_files AS BIGINT) AS non_null_files,
       first_landed_ts
FROM kinds
