-- Labelled pairs by true and predicted label at 0.5.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
),
g(is_mule, prediction) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT g.is_mule, g.prediction,
       (SELECT count(*) FROM p WHERE p.label = g.is_mule AND CAST(p.score >= 0.5 AS INTEGER) = g.prediction) AS n
FROM g
