-- Per-class precision, recall, F1 and support, accuracy and averages.
WITH s AS (
    SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS score
    FROM mule_scores
), p AS (
    SELECT CAST(l.is_mule AS INTEGER) AS label, s.score FROM s JOIN mule_labels l ON s.account_id = l.account_id
    WHERE s.score IS NOT NULL
),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS n00, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS n01,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS n10, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS n11 FROM p),
m AS (SELECT *, n00 + n01 AS s0, n10 + n11 AS s1, n00 + n01 + n10 + n11 AS t,
             CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0.0 END AS p0,
             CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0.0 END AS r0,
             CASE WHEN n11 + n01 > 0 THEN n11 / (n11 + n01) ELSE 0.0 END AS p1,
             CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) ELSE 0.0 END AS r1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM m)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN t > 0 THEN (n00 + n11) / t ELSE 0.0 END, t FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, t FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN t > 0 THEN (p0 * s0 + p1 * s1) / t ELSE 0.0 END,
       CASE WHEN t > 0 THEN (r0 * s0 + r1 * s1) / t ELSE 0.0 END, CASE WHEN t > 0 THEN (f0 * s0 + f1 * s1) / t ELSE 0.0 END, t FROM f
