-- Observed mule rate per tenth of the score range.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
)
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS mules,
       avg(score) AS mean_score, count(*) FILTER (WHERE label = 1) / count(*) AS mule_rate
FROM p GROUP BY 1
