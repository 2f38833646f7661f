-- uses: messages
SELECT topic,
       if(object IS NULL, '(malformed)',
          coalesce(array_to_string(list_sort(list_distinct(json_keys(object))), ','), '')) AS shape,
       count(*) AS records, count(DISTINCT msg_key) AS producers,
       epoch_ms(min(appended_ms)) AS first_seen, epoch_ms(max(appended_ms)) AS last_seen
FROM messages
GROUP BY ALL
