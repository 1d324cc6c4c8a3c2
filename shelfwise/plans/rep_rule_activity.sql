-- Rules per rep, date, note and kind, in DuckDB SQL.
WITH texts AS (
  SELECT t.edit_seq, t.recipient, t.row_no, t.ts, t.value,
    (SELECT x.value FROM sheet_edits x WHERE x.recipient = t.recipient AND x.sheet = 'Weekly_View' AND x.row_no = 1 AND x.col_no = 3 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1) AS campaign,
    (SELECT x.value FROM sheet_edits x WHERE x.recipient = t.recipient AND x.sheet = 'Weekly_View' AND x.row_no = 2 AND x.col_no = 3 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1) AS ad_group
  FROM sheet_edits t
  WHERE t.sheet = 'Negative Kewords' AND t.row_no > 1 AND t.col_no = 4 AND t.value IS NOT NULL AND t.value <> ''
),
writes AS (
  SELECT edit_seq, recipient, row_no, 2 AS col, campaign AS v, CAST(NULL AS DATE) AS d FROM texts
  UNION ALL SELECT edit_seq, recipient, row_no, 3, ad_group, NULL FROM texts
  UNION ALL SELECT edit_seq, recipient, row_no, 4, value, NULL FROM texts
  UNION ALL SELECT edit_seq, recipient, row_no, 1, NULL, CAST(timezone('America/Los_Angeles', timezone('UTC', ts)) AS DATE) FROM texts
  UNION ALL SELECT edit_seq, recipient, row_no, col_no, value, NULL FROM sheet_edits
    WHERE sheet = 'Negative Kewords' AND row_no > 1 AND (col_no IN (2, 3) OR (col_no = 4 AND (value IS NULL OR value = '')))
),
rules AS (
  SELECT t.edit_seq, t.recipient, t.row_no,
    (SELECT x.d FROM writes x WHERE x.recipient = t.recipient AND x.row_no = t.row_no AND x.col = 1 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1) AS rule_date,
    (SELECT x.v FROM writes x WHERE x.recipient = t.recipient AND x.row_no = t.row_no AND x.col = 2 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1) AS campaign,
    (SELECT x.v FROM writes x WHERE x.recipient = t.recipient AND x.row_no = t.row_no AND x.col = 3 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1) AS ad_group,
    coalesce((SELECT x.v FROM writes x WHERE x.recipient = t.recipient AND x.row_no = t.row_no AND x.col = 4 AND x.edit_seq < t.edit_seq ORDER BY x.edit_seq DESC LIMIT 1), '') AS rule_text,
    t.value AS rule_type,
    CASE WHEN contains(t.value, 'AM') THEN 'AM' ELSE 'Negative' END AS note,
    contains(t.value, 'EXACT') AS exact
  FROM sheet_edits t
  WHERE t.sheet = 'Negative Kewords' AND t.row_no > 1 AND t.col_no = 5 AND t.value IS NOT NULL AND t.value <> ''
)
SELECT recipient, rule_date, note, exact, CAST(count(*) AS BIGINT) AS rules FROM rules GROUP BY ALL
