-- Customers with a null or blank city, and with a null or blank email.
SELECT sum(if(trim(city) != '', 0, 1))::BIGINT AS customers_missing_city,
    sum(if(trim(email) != '', 0, 1))::BIGINT AS customers_missing_email
FROM customers
