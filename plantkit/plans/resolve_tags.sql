WITH p AS (
    SELECT tag, point_id, webid,
           row_number() OVER (PARTITION BY tag ORDER BY point_id) AS rn,
           count(*) OVER (PARTITION BY tag) AS candidates
    FROM point_catalog
)
SELECT t.tag, p.point_id, p.webid, p.candidates
FROM (SELECT DISTINCT tag FROM sensor_readings) t
JOIN p ON p.tag = t.tag AND p.rn = 1
