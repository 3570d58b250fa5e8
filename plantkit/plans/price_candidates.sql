WITH named AS (
    SELECT sheet_name, arg_min(sheet_id, (list_pos, sheet_id)) AS sheet_id FROM sheet_catalog GROUP BY sheet_name
), ps AS (
    SELECT sheet_id FROM named WHERE starts_with(sheet_name, 'Economic Thresholds - ')
), cols AS (
    SELECT c.* FROM sheet_columns c JOIN ps USING (sheet_id)
), found AS (
    SELECT sheet_id, column_id, title, col_index,
           CASE WHEN regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 1) <> '' AND TRY(make_date(CASE WHEN length(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3)) = 2 THEN CASE WHEN CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3) AS INTEGER) <= 30 THEN 2000 + CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3) AS INTEGER) ELSE 1900 + CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3) AS INTEGER) END ELSE TRY_CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3) AS INTEGER) END, CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 1) AS INTEGER), CAST(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 2) AS INTEGER))) IS NOT NULL THEN regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 1) || '/' || regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 2) || '/' || right(regexp_extract(title, '\b(\d{1,2})/(\d{1,2})/(\d{2,4})\b', 3), 2) END AS l0,
           CASE WHEN regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 1) <> '' AND TRY(make_date(CASE WHEN length(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3)) = 2 THEN CASE WHEN CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3) AS INTEGER) <= 30 THEN 2000 + CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3) AS INTEGER) ELSE 1900 + CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3) AS INTEGER) END ELSE TRY_CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3) AS INTEGER) END, CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 1) AS INTEGER), CAST(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 2) AS INTEGER))) IS NOT NULL THEN regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 1) || '/' || regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 2) || '/' || right(regexp_extract(title, '\b(\d{1,2})-(\d{1,2})-(\d{2,4})\b', 3), 2) END AS l1,
           CASE WHEN regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 1) <> '' AND TRY(make_date(CASE WHEN length(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3)) = 2 THEN CASE WHEN CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3) AS INTEGER) <= 30 THEN 2000 + CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3) AS INTEGER) ELSE 1900 + CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3) AS INTEGER) END ELSE TRY_CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3) AS INTEGER) END, CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 1) AS INTEGER), CAST(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 2) AS INTEGER))) IS NOT NULL THEN regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 1) || '/' || regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 2) || '/' || right(regexp_extract(title, '\b(\d{1,2})\.(\d{1,2})\.(\d{2,4})\b', 3), 2) END AS l2
    FROM cols
), heads AS (
    SELECT sheet_id, column_id, title, col_index,
           CASE WHEN title IN ('QENEL', 'Market Entity', 'Internal Name', 'Plant Code', 'Subplant', 'GlobalPlantcode')
                THEN title ELSE coalesce(l0, l1, l2, title) END AS searched
    FROM found
), renamed AS (
    SELECT *, CASE searched WHEN 'Plant Code' THEN 'GlobalPlantcode' WHEN 'Before 12/16/24' THEN '10/1/24' ELSE searched END AS new_title
    FROM heads
), chosen AS (
    SELECT sheet_id, title, arg_max(column_id, (coalesce(col_index, 0), column_id)) AS column_id
    FROM cols GROUP BY sheet_id, title
), dated AS (
    SELECT r.sheet_id, r.column_id,
           TRY(make_date(
               CASE WHEN CAST(split_part(new_title, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(split_part(new_title, '/', 3) AS INTEGER),
               CAST(split_part(new_title, '/', 1) AS INTEGER), CAST(split_part(new_title, '/', 2) AS INTEGER))) AS d
    FROM renamed r
    WHERE regexp_full_match(new_title, '\d{1,2}/\d{1,2}/\d{2}')
), rows AS (
    SELECT r.sheet_id, r.row_id, r.cells FROM sheet_rows r JOIN ps USING (sheet_id)
), idcols AS (
    SELECT sheet_id,
           max(column_id) FILTER (WHERE title = 'Internal Name') AS name_col,
           max(column_id) FILTER (WHERE title = 'Plant Code') AS plant_col,
           max(column_id) FILTER (WHERE title = 'Subplant') AS sub_col
    FROM chosen GROUP BY sheet_id
), rowvals AS (
    SELECT r.sheet_id, r.row_id, r.cells,
           list_filter(r.cells, lambda c: c.columnId = i.name_col)[1].value AS internal_name,
           list_filter(r.cells, lambda c: c.columnId = i.plant_col)[1].value AS plant_code,
           list_filter(r.cells, lambda c: c.columnId = i.sub_col)[1].value AS subplant_text
    FROM rows r LEFT JOIN idcols i USING (sheet_id)
)
SELECT v.sheet_id, v.row_id, d.column_id, v.internal_name AS InternalName, v.plant_code AS GlobalPlantcode,
       CAST(trunc(CAST(regexp_replace(v.subplant_text, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) AS Subplant,
       CAST(d.d AS TIMESTAMP) AS PriceStartDate,
       CAST(regexp_replace(list_filter(v.cells, lambda c: c.columnId = d.column_id)[1].value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS EconomicThresholdPrice
FROM rowvals v JOIN dated d USING (sheet_id)
WHERE d.d IS NOT NULL
  AND regexp_full_match(regexp_replace(list_filter(v.cells, lambda c: c.columnId = d.column_id)[1].value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
