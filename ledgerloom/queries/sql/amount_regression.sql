-- Solved by elimination: each input in turn is regressed out of all later variables.
WITH variables AS (
    SELECT age AS a, ln(1 + net_worth) AS w, (gender = 'Женщина')::DOUBLE AS f, ln(1 + amount) AS y
    FROM joined_transactions
    WHERE client_ok AND amount + age + net_worth IS NOT NULL AND gender IS NOT NULL
), without_age AS (
    SELECT *, w - a * regr_slope(w, a) OVER () AS w1, f - a * regr_slope(f, a) OVER () AS f1 FROM variables
), without_worth AS (
    SELECT *, f1 - w1 * regr_slope(f1, w1) OVER () AS f2 FROM without_age
), with_female AS (
    SELECT *, regr_slope(y, f2) OVER () AS female_coef FROM without_worth
), with_worth AS (
    SELECT *, regr_slope(y - female_coef * f, w1) OVER () AS worth_coef FROM with_female
), rest AS (
    SELECT *, y - female_coef * f - worth_coef * w AS r FROM with_worth
)
SELECT count(*) AS n_rows, regr_intercept(r, a) AS intercept, nullif(regr_slope(r, a), 'nan') AS age_coef,
       nullif(max(worth_coef), 'nan') AS worth_coef, nullif(max(female_coef), 'nan') AS female_coef,
       1 - var_pop(r) * (1 - regr_r2(r, a)) / var_pop(y) AS r_squared
FROM rest
