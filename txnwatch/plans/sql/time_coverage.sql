-- First and last transfer time and the calendar days covered.
SELECT min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT CAST("timestamp" AS DATE)) AS distinct_days,
       count(*) - count("timestamp") AS null_timestamps
FROM transfers
