-- uses: arrivals=delivery_arrivals, verdicts
SELECT d.* FROM deliveries d JOIN verdicts USING (position) WHERE verdict = 'kept'
