WITH named AS (
    SELECT sheet_name, arg_min(sheet_id, (list_pos, sheet_id)) AS sheet_id FROM sheet_catalog GROUP BY sheet_name
), sheets AS (
    SELECT 'tracker' AS sheet_type, sheet_id FROM named WHERE sheet_name = 'Outage Insurance Claims Tracker'
    UNION ALL SELECT 'archive', sheet_id FROM named WHERE sheet_name = 'Outage Insurance Claims Archive'
), key_title AS (
    SELECT arg_min(ss_field, pair_no) AS title FROM field_map WHERE qb_field = 'Record ID#'
), key_col AS (
    SELECT c.sheet_id, arg_max(c.column_id, (coalesce(c.col_index, 0), c.column_id)) AS column_id
    FROM sheet_columns c JOIN key_title k ON c.title = k.title
    GROUP BY c.sheet_id
), cells AS (
    SELECT s.sheet_type, r.row_id, r.row_number, r.parent_id, r.indent, k.column_id AS key_col,
           unnest(r.cells) AS cell
    FROM sheet_rows r JOIN sheets s USING (sheet_id) JOIN key_col k USING (sheet_id)
), firsts AS (
    SELECT sheet_type, row_id, row_number, parent_id, indent,
           first(cell.displayValue ORDER BY 1) FILTER (WHERE cell.columnId = key_col) AS dv
    FROM cells GROUP BY sheet_type, row_id, row_number, parent_id, indent
)
SELECT sheet_type, dv AS claim_id,
       arg_min(row_id, (row_number IS NULL, row_number, row_id)) AS row_id,
       count(*) AS copies
FROM firsts WHERE dv IS NOT NULL AND dv <> ''
GROUP BY sheet_type, dv