-- Payments with a null or blank method.
SELECT sum(if(trim(payment_method) != '', 0, 1))::BIGINT AS payments_missing_method FROM payments
