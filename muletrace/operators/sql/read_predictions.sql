-- Validated scores: NaN and non-numbers as null.
SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS is_mule FROM mule_scores
