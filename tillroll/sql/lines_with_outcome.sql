-- Every raw line with its cleaning outcome: 'kept' or the first reason it is rejected.
SELECT * EXCLUDE (reason, rn),
       CASE WHEN reason IS NOT NULL THEN reason WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END AS outcome
FROM (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
           PARTITION BY reason IS NULL, invoice_no, stock_code, quantity, unit_price, invoice_date
           ORDER BY sheet_no, row_no) END AS rn
  FROM ({rule_reason})
)
