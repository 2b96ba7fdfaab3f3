-- Each distinct data line with its kind, its fields and its status.
WITH declared AS (
    SELECT 'transaction' AS kind, list(column_type) AS types FROM (DESCRIBE card_transactions)
    UNION ALL SELECT 'identity', list(column_type) FROM (DESCRIBE tx_identity)
), split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                  || regexp_extract(field, '^"((?:[^"]|"")*)"?(.*)', 2)
             ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM (SELECT DISTINCT * FROM csv_lines WHERE line_no > 1)
    JOIN declared ON starts_with(file_name, kind || '_')
)
SELECT kind, file_name, line_no, delivered_at,
       CASE WHEN len(fields) <> len(types) THEN 'field_count'
            WHEN fields[1] = '' THEN 'bad_value'
            WHEN kind = 'transaction' AND (fields[3] = '' OR fields[2] NOT IN ('0', '1')) THEN 'bad_value'
            WHEN list_bool_and([
                fields[i] = '' OR CASE types[i]
                    WHEN 'VARCHAR' THEN true
                    WHEN 'DOUBLE' THEN regexp_full_match(fields[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    ELSE regexp_full_match(fields[i], '[+-]?\d+') AND try_cast(fields[i] AS BIGINT) IS NOT NULL END
                FOR i IN generate_series(1, len(types))
            ]) THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS cells
FROM split
