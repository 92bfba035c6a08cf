-- uses: answers
SELECT response_id,
       coalesce(status_code, CASE net_error WHEN 'timeout' THEN 504 WHEN 'connection' THEN 503 ELSE 500 END) AS code,
       CASE WHEN code >= 300 THEN 'API Error (' || code || '): ' ||
           CASE WHEN status_code IS NULL AND code = 504 THEN 'The request timed out.'
                WHEN status_code IS NULL AND code = 503 THEN 'A network connection error occurred.'
                WHEN status_code IS NULL THEN 'An unexpected error occurred.'
                WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message'
                WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error'
                WHEN doc IS NOT NULL THEN 'An HTTP error occurred.'
                WHEN body <> '' THEN substring(body, 1, 200)
                ELSE 'An HTTP error occurred with no response body.' END
       END AS error_message,
       returned_id,
       response_id IN (SELECT response_id FROM answers) AS is_answer
FROM replies
