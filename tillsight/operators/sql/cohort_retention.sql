WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS month
    FROM kept_lines WHERE customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
)
SELECT CAST(year(cohort) * 100 + month(cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', cohort, m.month) AS INTEGER) AS months_since,
       count(*) AS customers,
       any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM months m JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, m.month
