WITH visited AS (
    SELECT DISTINCT customer_id, sale_date, minor_name
    FROM kept_lines WHERE customer_id IS NOT NULL AND minor_name IS NOT NULL
), alone AS (
    SELECT minor_name, count(*) AS visits FROM visited GROUP BY minor_name
), visits AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM visited)
)
SELECT x.minor_name AS minor_a, y.minor_name AS minor_b,
       count(*) AS visits_both,
       any_value(a.visits) AS visits_a,
       any_value(b.visits) AS visits_b,
       count(*) * any_value(n) / (any_value(a.visits) * any_value(b.visits)) AS lift
FROM visited x
JOIN visited y ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date AND x.minor_name < y.minor_name
JOIN alone a ON a.minor_name = x.minor_name
JOIN alone b ON b.minor_name = y.minor_name
CROSS JOIN visits
GROUP BY x.minor_name, y.minor_name
