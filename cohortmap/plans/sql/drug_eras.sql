-- Each patient's eras on any drug, with pads of 0 and 30 days.
WITH intervals AS (
    SELECT DISTINCT unnest([0, 30]) AS pad_days, person_id, drug_exposure_id,
           drug_exposure_start_date AS start_date,
           greatest(drug_exposure_start_date, drug_exposure_end_date) AS end_date
    FROM drug_exposure
),
openings AS (
    SELECT *, start_date > pad_days + max(end_date) OVER (
        PARTITION BY pad_days, person_id ORDER BY start_date, drug_exposure_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens_era
    FROM intervals
),
numbered AS (
    SELECT *, count(*) FILTER (opens_era) OVER (PARTITION BY pad_days, person_id ORDER BY start_date) AS era_no
    FROM openings
)
SELECT pad_days, person_id, min(start_date) AS era_start_date, max(end_date) AS era_end_date,
       count(*) AS event_count
FROM numbered
GROUP BY pad_days, person_id, era_no
