SELECT DISTINCT *, if(op IN ('r', 'c', 'u'), after_image, NULL) AS row_image
FROM customer_cdc
WHERE source_db = 'customer_db' AND source_table IN ('customers', 'accounts', 'kyc_data')
