-- Precision and recall at every distinct score threshold.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
),
t AS (SELECT DISTINCT score AS threshold FROM p)
SELECT threshold,
       (SELECT count(*) FROM p WHERE score >= threshold AND label = 1) AS tp,
       (SELECT count(*) FROM p WHERE score >= threshold AND label = 0) AS fp,
       (SELECT count(*) FROM p WHERE score >= threshold AND label = 1) / (SELECT count(*) FROM p WHERE score >= threshold) AS precision,
       CASE WHEN (SELECT count(*) FROM p WHERE label = 1) > 0 THEN
            (SELECT count(*) FROM p WHERE score >= threshold AND label = 1) / (SELECT count(*) FROM p WHERE label = 1) END AS recall
FROM t
