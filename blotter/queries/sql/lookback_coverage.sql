WITH delays AS (
    SELECT DISTINCT row_id, offense_datetime, published_at FROM ${incidents} WHERE published_at >= offense_datetime
),
counts AS (
    SELECT
        lookback_days,
        (SELECT count(*) FROM delays WHERE published_at <= offense_datetime + to_days(lookback_days)) AS covered,
        (SELECT count(*) FROM delays WHERE published_at > offense_datetime + to_days(lookback_days)) AS missed
    FROM (SELECT unnest([1, 3, 7, 14, 30, 90]) AS lookback_days)
)
SELECT *, covered / nullif(covered + missed, 0) AS covered_share FROM counts
