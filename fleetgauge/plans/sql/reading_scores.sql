-- uses: counted=first_deliveries, scored
SELECT delivery_id, window_start, n, mean, stddev, if(z < 1e-9, 0, z) AS z FROM scored
