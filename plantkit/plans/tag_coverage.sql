SELECT r.tag,
       r.tag IN (SELECT tag FROM point_catalog) AS resolved,
       count(*) AS readings,
       count(*) FILTER (WHERE r.value IS NOT NULL AND NOT isnan(r.value)) AS valid_readings
FROM sensor_readings r
GROUP BY r.tag
