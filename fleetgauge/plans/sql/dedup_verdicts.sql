-- uses: arrivals=delivery_arrivals, verdicts
SELECT d.delivery_id, verdict, o.delivery_id AS duplicate_of
FROM deliveries d JOIN verdicts USING (position) LEFT JOIN deliveries o ON o.position = original
