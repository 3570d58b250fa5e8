SELECT pair_no, qb_field, ss_field,
       pair_no = min(pair_no) OVER (PARTITION BY qb_field) AS first_for_source
FROM field_map
