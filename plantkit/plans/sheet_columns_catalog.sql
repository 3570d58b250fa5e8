SELECT sheet_id, column_id, title,
       coalesce(col_type, 'TEXT_NUMBER') AS col_type,
       coalesce(col_index, 0) AS col_index
FROM sheet_columns
