-- uses: event_failures
SELECT error, count(DISTINCT row_id) AS error_count, row_number() OVER (ORDER BY error) - 1 AS sno
FROM event_failures
GROUP BY error
