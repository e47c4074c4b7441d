-- Lines per arrival date and cleaning outcome.
SELECT CAST(received_at AS DATE) AS arrival_date, outcome, count(*) AS lines
FROM ({lines_with_outcome})
GROUP BY 1, 2
