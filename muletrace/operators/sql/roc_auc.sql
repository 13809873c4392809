-- Mann-Whitney AUC of upstream scores against labels.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
)
SELECT CASE WHEN (SELECT count(*) FROM p WHERE label = 1) > 0 AND (SELECT count(*) FROM p WHERE label = 0) > 0 THEN
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
          FROM p a JOIN p b ON a.label = 1 AND b.label = 0)
         / ((SELECT count(*) FROM p WHERE label = 1) * (SELECT count(*) FROM p WHERE label = 0)) END AS auc,
       (SELECT count(*) FROM p WHERE label = 1) AS positives, (SELECT count(*) FROM p WHERE label = 0) AS negatives
