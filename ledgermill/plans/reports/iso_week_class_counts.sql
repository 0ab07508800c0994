WITH weeks AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(isoyear(day) AS INTEGER) AS iso_year,
           CAST(week(day) AS INTEGER) AS iso_week, classifies, count(*) AS number_of_transactions
    FROM transactions
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.number_of_transactions, 0) AS previous_week_count
FROM weeks this
LEFT JOIN weeks earlier ON earlier.classifies = this.classifies AND earlier.week_start = this.week_start - 7
