-- Rows in, rows removed per reason, rows kept, and the share removed.
WITH c AS (SELECT outcome, count(*) AS n FROM ({lines_with_outcome}) GROUP BY outcome),
     steps AS (SELECT * FROM (VALUES ('input', 1), ('cancellation', 2), ('missing_customer', 3), ('bad_quantity', 4),
                                     ('bad_price', 5), ('non_product', 6), ('duplicate', 7), ('kept', 8)) v(step, step_order)),
     tot AS (SELECT (SELECT count(*) FROM invoice_lines) AS input, coalesce((SELECT n FROM c WHERE outcome = 'kept'), 0) AS kept)
SELECT step, CAST(step_order AS INTEGER) AS step_order,
       CAST(CASE WHEN step = 'input' THEN tot.input ELSE coalesce(c.n, 0) END AS BIGINT) AS rows,
       CASE WHEN step = 'kept' AND tot.input > 0
            THEN round(CAST(100.0 * (tot.input - tot.kept) / tot.input AS DOUBLE), 1) END AS pct_removed
FROM steps CROSS JOIN tot LEFT JOIN c ON c.outcome = steps.step
