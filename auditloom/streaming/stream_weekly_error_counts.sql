-- uses: event_failures
WITH weeks AS (
    SELECT row_id,
        date_trunc('week', coalesce(event_start_date, event_end_date, loaded_at))::DATE AS week_start,
        count(*) OVER (PARTITION BY week_start) AS week_rows
    FROM sport_events
)
SELECT week_start, error, count(DISTINCT row_id) AS error_count, week_rows
FROM weeks JOIN event_failures USING (row_id)
GROUP BY ALL
