, tested AS (
    SELECT feed_file, accident_id, accident_id = 0 AS no_accident,
           roc_year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
               AND try_cast(format('{:04d}-{:02d}-{:02d}', roc_year + 1911, month, day) AS DATE) IS NULL AS impossible_date,
           len(list_filter([gender_code, injury_code, cause_code_individual, cause_code_main, drinking_code,
                            license_code, hit_and_run_code, speed_limit, age], lambda x: x <> floor(x))) > 0 AS fractional_value,
           vehicle_code IS NOT NULL AND vehicle_code NOT IN (SELECT code FROM vehicle_code_list) AS unlisted_vehicle,
           cause_code_individual IS NOT NULL AND cause_code_individual NOT IN (SELECT code FROM cause_code_list) AS unlisted_cause
    FROM numbered_feed
),
judged AS (
    SELECT *, bool_or(no_accident OR impossible_date OR fractional_value) OVER (PARTITION BY accident_id) AS quarantined
    FROM tested
),
per_test AS (
    SELECT feed_file, quarantined,
           unnest([{'test': 'no_accident', 'blocking': 1, 'failed': no_accident},
                   {'test': 'impossible_date', 'blocking': 1, 'failed': impossible_date},
                   {'test': 'fractional_value', 'blocking': 1, 'failed': fractional_value},
                   {'test': 'unlisted_vehicle', 'blocking': 0, 'failed': unlisted_vehicle},
                   {'test': 'unlisted_cause', 'blocking': 0, 'failed': unlisted_cause}]) AS t
    FROM judged
)
SELECT feed_file, t.test AS test, t.blocking AS blocking, count(*) FILTER (t.failed) AS failed_rows,
       count(*) FILTER (quarantined) AS quarantined_rows
FROM per_test GROUP BY ALL
