WITH feed_records AS (SELECT dataset_id, unnest(records) AS record FROM ${parsed_pages}),
fields AS (SELECT dataset_id, record, unnest(list_distinct(json_keys(record))) AS field_name FROM feed_records),
typed AS (
    SELECT
        dataset_id,
        field_name,
        CASE json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN NULL
            WHEN 'ARRAY' THEN 'array'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'VARCHAR' THEN 'string'
            ELSE 'number'
        END AS kind
    FROM fields
)
SELECT dataset_id, field_name, records, count(kind) AS filled, list_sort(list_distinct(list(kind))) AS json_types
FROM typed JOIN (SELECT dataset_id, count(*) AS records FROM feed_records GROUP BY ALL) USING (dataset_id)
GROUP BY ALL
