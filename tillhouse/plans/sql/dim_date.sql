SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
    year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
    dayname(d) AS day_name, monthname(d) AS month_name, week(d)::INT AS week_of_year,
    isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (d)
