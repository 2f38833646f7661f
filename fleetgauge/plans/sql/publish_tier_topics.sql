-- Every column but the message's JSON text, whose spelling is free.
-- uses: tenant_tiers
SELECT delivery_id, 'measurements-' || tier AS topic, device_id || '@' || customer_id AS msg_key
FROM measurements JOIN tenant_tiers USING (customer_id)
