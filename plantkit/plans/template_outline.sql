WITH t AS (
    SELECT sheet_id FROM (
        SELECT sheet_id, row_number() OVER (ORDER BY list_pos, sheet_id) AS rn
        FROM sheet_catalog WHERE sheet_name = 'Insurance Claim Task Template'
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY r.row_number ASC NULLS LAST, r.row_id) AS INTEGER) AS template_row_index,
       r.row_id, r.indent AS indent_level, CAST(len(r.cells) AS INTEGER) AS num_cells
FROM sheet_rows r JOIN t USING (sheet_id)
