WITH h AS (
    SELECT * FROM price_history WHERE GlobalPlantcode IS NOT NULL AND Subplant IS NOT NULL
), ranked AS (
    SELECT GlobalPlantcode, Subplant, EconomicThresholdPrice AS p,
           row_number() OVER (PARTITION BY GlobalPlantcode, Subplant
                              ORDER BY PriceStartDate DESC NULLS FIRST, EconomicThresholdPrice DESC) AS rn
    FROM h WHERE EconomicThresholdPrice IS NOT NULL
), g AS (
    SELECT GlobalPlantcode, Subplant, max(PriceStartDate) AS latest_date, count(*) AS rows
    FROM h GROUP BY GlobalPlantcode, Subplant
)
SELECT g.GlobalPlantcode, g.Subplant, g.latest_date, r.p AS latest_price, g.rows
FROM g LEFT JOIN ranked r
  ON r.GlobalPlantcode = g.GlobalPlantcode AND r.Subplant = g.Subplant AND r.rn = 1
