-- uses: messages
SELECT topic, partition_no, offset_no, epoch_ms(appended_ms) AS appended_at, reason, msg_key,
       msg_value
FROM messages WHERE reason IS NOT NULL
