WITH t AS (
    SELECT DISTINCT GlobalPlantcode, ElementCode, PlantName, PlantCode FROM price_history
)
SELECT GlobalPlantcode, ElementCode, PlantName, PlantCode,
       count(*) OVER (PARTITION BY GlobalPlantcode) AS tuples
FROM t
