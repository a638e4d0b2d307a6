WITH
-- include judged_messages
SELECT seq, received_at, topic, payload, reason FROM judged_messages WHERE reason IS NOT NULL
