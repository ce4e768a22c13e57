-- The valid messages.
-- uses: decoded_messages
SELECT * EXCLUDE (error_reason) FROM decoded_messages WHERE error_reason IS NULL
