-- Payloads carried by two or more messages, byte for byte.
SELECT decode(value) AS value, count(*) AS copies, min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM fare_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY fare_messages.value HAVING count(*) >= 2
