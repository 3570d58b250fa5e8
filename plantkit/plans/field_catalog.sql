WITH mapped AS (
    SELECT field_id, label FROM record_fields
    WHERE label IN (SELECT qb_field FROM field_map)
)
SELECT coalesce(m.field_id, s.field_id) AS field_id,
       coalesce(m.label, s.label) AS label,
       CASE WHEN coalesce(m.label, s.label) LIKE '%Longitude%' THEN 'coordinate' ELSE 'standard' END AS kind
FROM mapped m
FULL OUTER JOIN (SELECT 515 AS field_id, 'Unit # - Longitude' AS label) s ON m.field_id = s.field_id
