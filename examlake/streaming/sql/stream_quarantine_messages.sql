-- uses: decoded_messages
SELECT msg_partition, msg_offset, msg_time, error_reason
FROM decoded_messages
WHERE error_reason IS NOT NULL
