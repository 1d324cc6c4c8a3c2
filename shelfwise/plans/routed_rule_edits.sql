-- Sheet edits routed as the edit trigger does, in DuckDB SQL.
SELECT edit_seq, recipient, sheet, row_no, col_no, value,
  CASE WHEN sheet = 'Negative Kewords' AND row_no <> 1 AND col_no = 4 AND value IS NOT NULL AND value <> '' THEN 'text'
       WHEN sheet = 'Negative Kewords' AND row_no <> 1 AND col_no = 5 AND value IS NOT NULL AND value <> '' THEN 'type'
       ELSE 'ignored' END AS route
FROM sheet_edits
