-- The entry events that one observation period fits, with the latest end of such a period.
-- uses: cohort_entry_events, definition_status
SELECT cohort_definition_id, event_table, event_id, person_id, event_date,
       max(observation_period_end_date) AS exit_date
FROM cohort_entry_events
JOIN definition_status USING (cohort_definition_id)
JOIN observation_period USING (person_id)
WHERE event_date BETWEEN observation_period_start_date + prior_days AND observation_period_end_date - post_days
GROUP BY ALL
