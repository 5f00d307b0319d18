SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
    email, phone_number, gender, birth_date, country, loyalty_tier, registration_date
FROM silver_customer_master
