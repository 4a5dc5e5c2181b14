-- uses: numeric_intents
WITH dated AS (
    SELECT sender, date_trunc('week', day)::DATE AS week, min(week) OVER (PARTITION BY sender) AS cohort_week
    FROM numeric_intents
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_offset, count(DISTINCT sender) AS active_senders,
       count(*) AS intent_count, cohort_size, active_senders / cohort_size AS retention
FROM dated JOIN (SELECT cohort_week, count(DISTINCT sender) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
