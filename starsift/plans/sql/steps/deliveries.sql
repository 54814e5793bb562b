SELECT DISTINCT * FROM review_deliveries
