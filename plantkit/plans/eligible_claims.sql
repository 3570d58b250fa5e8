WITH cur AS (
    SELECT record_id, arg_max(fields, fetched_at) AS fields FROM outage_records GROUP BY record_id
), ids AS (
    SELECT
        (SELECT min(field_id) FROM record_fields WHERE label = 'Technology') AS tech_id,
        (SELECT min(field_id) FROM record_fields WHERE label = 'Estimated cost to repair / return to service') AS cost_id,
        (SELECT min(field_id) FROM record_fields WHERE label = 'Total Downtime') AS down_id
), raw AS (
    SELECT record_id,
           json_extract(fields, '$."516".value') AS flag,
           json_extract(fields, '$."440".value') AS st,
           json_extract(fields, '$."' || CAST(tech_id AS VARCHAR) || '".value') AS tech,
           json_extract(fields, '$."' || CAST(cost_id AS VARCHAR) || '".value') AS cost,
           json_extract(fields, '$."' || CAST(down_id AS VARCHAR) || '".value') AS down
    FROM cur, ids
), num AS (
    SELECT record_id,
           CASE WHEN json_type(flag) = 'VARCHAR' THEN json_extract_string(flag, '$') END AS flag_text,
           CASE WHEN json_type(tech) = 'VARCHAR' THEN json_extract_string(tech, '$') END AS technology,
           CASE WHEN json_type(st) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(st AS DOUBLE)
                WHEN json_type(st) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(st, '$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(regexp_replace(json_extract_string(st, '$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS start_ms,
           CASE WHEN json_type(cost) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(cost AS DOUBLE)
                WHEN json_type(cost) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(cost, '$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(regexp_replace(json_extract_string(cost, '$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cost,
           CASE WHEN json_type(down) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(down AS DOUBLE)
                WHEN json_type(down) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(down, '$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(regexp_replace(json_extract_string(down, '$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END / 3600000.0 AS downtime_hours
    FROM raw
)
SELECT record_id, CAST(record_id AS VARCHAR) AS claim_id, technology,
       make_timestamp(CAST(floor(start_ms * 1000) AS BIGINT)) AS start_at, downtime_hours, cost
FROM num
WHERE flag_text = 'yes'
  AND start_ms >= 1730419200000
  AND (downtime_hours > 720
       OR (technology = 'Wind' AND cost > 216000)
       OR (technology IN ('Solar', 'BESS') AND cost > 160000))
