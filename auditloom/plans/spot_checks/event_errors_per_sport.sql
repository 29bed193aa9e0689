-- uses: event_failures
SELECT event_category, error, count(DISTINCT row_id) AS error_count
FROM clean_sport_events JOIN event_failures USING (row_id)
GROUP BY ALL
