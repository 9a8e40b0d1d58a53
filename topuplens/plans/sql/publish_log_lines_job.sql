SELECT CAST(NULL AS VARCHAR) AS key, value FROM topup_messages WHERE value IS NOT NULL
