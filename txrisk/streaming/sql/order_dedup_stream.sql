SELECT * RENAME (city AS address_city, state AS address_state, zipcode AS address_zipcode)
FROM ${flat_orders}
QUALIFY orderid IS NULL OR log_offset = min(log_offset) OVER (PARTITION BY orderid)
