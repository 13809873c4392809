-- Great-circle diagonal of the bounding box of each account's locations.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
), ve AS (
    SELECT v.*, d.latitude, d.longitude, d.ip_address, d.balance_after_transaction,
           d.part_transaction_type, d.atm_deposit_channel_code, d.transaction_sub_type
    FROM v LEFT JOIN txn_details d ON v.transaction_id = d.transaction_id
),
g AS (SELECT account_id, radians(min(latitude)) AS a, radians(min(longitude)) AS b,
             radians(max(latitude)) AS c, radians(max(longitude)) AS d FROM ve GROUP BY account_id),
h AS (SELECT account_id, pow(sin((c - a) / 2), 2) + cos(a) * cos(c) * pow(sin((d - b) / 2), 2) AS x FROM g)
SELECT account_id, 2 * 6371.0 * CASE WHEN x IS NOT NULL THEN asin(sqrt(least(greatest(x, 0.0), 1.0))) END AS geo_bbox_km FROM h
