SELECT customer_id, device_id, device_id || '@' || customer_id AS device_key,
       count(*) OVER (PARTITION BY device_id) AS same_id,
       count(*) OVER (PARTITION BY device_id || '@' || customer_id) AS same_key, deliveries
FROM (SELECT customer_id, device_id, count(*) AS deliveries FROM measurements GROUP BY ALL)
QUALIFY same_id > 1 OR same_key > 1
