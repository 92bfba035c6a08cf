SELECT *,
       CASE WHEN regexp_full_match(target_value, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
            THEN try_cast(regexp_extract(target_value, '[+-]?[0-9]+') AS BIGINT) END AS id
FROM id_mappings
