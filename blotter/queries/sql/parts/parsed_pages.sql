-- Each page with its records; they are null if the page is unusable.
WITH arrays AS (
    SELECT
        *,
        -- DuckDB also takes trailing commas, NaN and Infinity, which are not JSON.
        CASE WHEN json_valid(body)
            AND regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g') !~ '(?is).*(,\s*[\]}]|nan|inf).*'
            THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END
        END AS items
    FROM feed_pages
)
SELECT
    * EXCLUDE (items, body),
    CASE WHEN http_status = 200 AND len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items) THEN items END
        AS records
FROM arrays
