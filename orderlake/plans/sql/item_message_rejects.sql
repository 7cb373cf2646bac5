-- uses: parsed_item_messages
SELECT "partition", "offset", kafka_timestamp, message_key, raw_payload, reason
FROM parsed_item_messages
WHERE reason IS NOT NULL
