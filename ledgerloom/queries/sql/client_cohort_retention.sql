WITH taken AS (
    SELECT *, date_trunc('month', transaction_date) AS first_day,
           min(date_trunc('month', transaction_date)) OVER (PARTITION BY client_id) AS cohort
    FROM joined_transactions
    WHERE client_ok
), calendar AS (
    SELECT cohort, net_worth_category, count(DISTINCT client_id) AS cohort_clients,
           unnest(generate_series(cohort, (SELECT max(first_day) FROM taken), INTERVAL 1 MONTH)) AS first_day
    FROM taken
    GROUP BY 1, 2
), counted AS (
    SELECT cohort, net_worth_category, first_day, cohort_clients,
           count(DISTINCT client_id) AS active_clients, coalesce(sum(money), 0)::DOUBLE AS total_revenue
    FROM calendar LEFT JOIN taken USING (cohort, net_worth_category, first_day)
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, net_worth_category,
       date_diff('month', cohort, first_day)::INTEGER AS months_since,
       cohort_clients, active_clients, active_clients / cohort_clients AS retention, total_revenue,
       sum(total_revenue) OVER (PARTITION BY cohort, net_worth_category ORDER BY first_day)
           / cohort_clients AS cumulative_revenue_per_client
FROM counted
