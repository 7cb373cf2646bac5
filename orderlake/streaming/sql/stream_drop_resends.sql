SELECT DISTINCT decode(value) AS raw_payload FROM order_messages WHERE octet_length(value) > 0
