-- uses: messages
SELECT topic, epoch_ms(appended_ms // 600000 * 600000) AS window_start, count(*) AS records,
       count(reason) AS dead_letters, count(reason) / count(*) AS dead_letter_rate,
       count(reason) >= 5 AND 10 * count(reason) > count(*) AS page
FROM messages
GROUP BY ALL
