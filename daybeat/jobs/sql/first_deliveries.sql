SELECT DISTINCT ON (event_key) * FROM event_deliveries ORDER BY event_key, received_at, delivery_id
