-- uses: tenant_tiers
SELECT delivery_id, customer_id, tier,
       if(row_number() OVER (PARTITION BY customer_id, epoch_ms(arrived_at) // 60000
                             ORDER BY arrived_at, delivery_id)
              <= CASE tier WHEN 'heavy' THEN 300 WHEN 'medium' THEN 100 ELSE 50 END,
          'main', 'overflow') AS route
FROM measurements JOIN tenant_tiers USING (customer_id)
