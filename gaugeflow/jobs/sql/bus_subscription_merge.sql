SELECT interface_id, seq, topic, count(*)::INTEGER AS n_deliveries
FROM (SELECT interface_id, publisher, unnest(topics) AS entry FROM bus_interfaces WHERE direction = 'subscriber')
JOIN bus_messages USING (publisher)
WHERE entry = '*' OR entry = topic
GROUP BY ALL
