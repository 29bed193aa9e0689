-- uses: event_failures
SELECT row_id, count(rule_no)::INT AS failure_count,
    coalesce(string_agg(error, '; ' ORDER BY rule_no), '') AS errors
FROM sport_events LEFT JOIN event_failures USING (row_id)
GROUP BY row_id
