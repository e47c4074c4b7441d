-- Every product week from first to last, with the mean and band of the previous eight weeks.
WITH w AS ({weekly_demand}),
span AS (SELECT stock_code, min(week_start) AS a, max(week_start) AS b FROM w GROUP BY 1),
grid AS (SELECT stock_code, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
f AS (SELECT g.stock_code, g.week_start, coalesce(w.units_sold, 0) AS units_sold,
             coalesce(w.revenue, CAST(0 AS DECIMAL(12,2))) AS revenue
      FROM grid g LEFT JOIN w USING (stock_code, week_start)),
s AS (SELECT *, avg(units_sold) OVER win AS m, stddev_samp(units_sold) OVER win AS sd FROM f
      WINDOW win AS (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT stock_code, week_start, units_sold, revenue,
       CAST(round(m) AS INTEGER) AS forecast_units,
       CAST(CASE WHEN sd IS NOT NULL THEN round(greatest(0, m - 1.96 * sd)) END AS INTEGER) AS forecast_lower,
       CAST(round(m + 1.96 * sd) AS INTEGER) AS forecast_upper
FROM s
