-- Churn predictions stored after all faultless batches, in batch order.
WITH scored AS (
  SELECT *, TRY_CAST(round(TRY_CAST(CAST(churn_score AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(5, 4)) AS score,
         count(*) OVER (PARTITION BY batch_no, customer_id, snapshot_date) AS same
  FROM churn_predictions
), bad AS (
  SELECT DISTINCT batch_no FROM scored
  WHERE snapshot_date IS NULL
     OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loaded_customers WHERE customer_id IS NOT NULL))
     OR (churn_score IS NOT NULL AND score IS NULL)
     OR (customer_id IS NOT NULL AND same > 1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY batch_no DESC) AS age
  FROM scored WHERE batch_no NOT IN (SELECT batch_no FROM bad)
)
SELECT prediction_id, batch_no, customer_id, snapshot_date, score AS churn_score, score >= 0.5 AS churn_label
FROM ranked WHERE age = 1 OR customer_id IS NULL
