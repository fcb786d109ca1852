-- Reviews with a null or blank text.
SELECT sum(if(trim(review_text) != '', 0, 1))::BIGINT AS reviews_missing_text FROM reviews
