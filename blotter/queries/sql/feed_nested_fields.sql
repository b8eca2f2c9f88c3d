SELECT
    dataset_id,
    record ->> '$.":id"' AS source_id,
    CASE WHEN json_type(record, '$.geocode') = 'OBJECT' THEN {
        'method': record ->> '$.geocode.method',
        score: CASE WHEN json_type(record, '$.geocode.score') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> '$.geocode.score' AS BIGINT)
        END
    } END AS geocode,
    CASE WHEN json_type(record, '$.flags') = 'ARRAY' THEN record ->> '$.flags[*]' END AS flags
FROM ${loaded_objects}
