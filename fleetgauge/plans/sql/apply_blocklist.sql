SELECT delivery_id, uuid, customer_id, device_id, ts, api_ingest_ts, reading
FROM measurements m
WHERE (
    SELECT arg_max(blocked, (effective_at, change_id)) FROM blocklist_changes c
    WHERE c.customer_id = m.customer_id AND c.device_id = m.device_id
      AND epoch_ms(effective_at) <= m.api_ingest_ts
) IS NOT TRUE
