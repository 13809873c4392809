-- Highest threshold reaching 85% recall, with its precision, recall and F1.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
),
t AS (SELECT DISTINCT score AS threshold FROM p),
c AS (SELECT threshold,
             (SELECT count(*) FROM p WHERE score >= threshold AND label = 1) AS tp,
             (SELECT count(*) FROM p WHERE score >= threshold) AS k,
             (SELECT count(*) FROM p WHERE label = 1) AS pos FROM t),
r AS (SELECT threshold, tp / k AS precision, CASE WHEN pos > 0 THEN tp / pos END AS recall, k FROM c)
SELECT threshold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, k AS flagged
FROM r WHERE recall >= 0.85 ORDER BY threshold DESC LIMIT 1
