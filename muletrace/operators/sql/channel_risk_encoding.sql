-- Risk code of each account's most and least common channel group.
WITH v AS (
    SELECT t.*, TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) AS ts
    FROM bank_txns t
    WHERE t.transaction_id IS NOT NULL AND t.account_id IS NOT NULL
      AND regexp_full_match(t.transaction_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      AND TRY_CAST(replace(t.transaction_timestamp, 'T', ' ') AS TIMESTAMP) IS NOT NULL
),
c AS (SELECT account_id, channel, count(*) AS n FROM v GROUP BY account_id, channel),
mo AS (SELECT account_id, channel FROM (SELECT account_id, channel, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, channel) rn
       FROM c WHERE channel IS NOT NULL) WHERE rn = 1),
le AS (SELECT account_id, channel FROM (SELECT account_id, channel,
       row_number() OVER (PARTITION BY account_id ORDER BY n, channel IS NOT NULL, channel) rn FROM c) WHERE rn = 1),
a AS (SELECT DISTINCT account_id FROM v),
g(code, risk) AS (VALUES
    ('UPC', 0), ('UPD', 0), ('IPM', 0), ('NTD', 0), ('END', 0), ('OPI', 0), ('PCA', 0), ('MCR', 0), ('MAC', 0),
    ('FTD', 2), ('FTC', 2), ('P2A', 2), ('IFD', 2), ('IFC', 2), ('ETD', 2), ('CTC', 2), ('SID', 2), ('IAD', 2),
    ('STD', 1), ('STC', 1), ('APD', 1), ('TPD', 1), ('TPC', 1), ('MAD', 1), ('RCD', 1),
    ('ATW', 4), ('CSD', 4), ('OCD', 4), ('NWD', 4), ('SCW', 4), ('CHQ', 4), ('CHD', 4),
    ('RTD', 3), ('CCL', 3), ('ASD', 3), ('NO_TXN', 5))
SELECT a.account_id,
       COALESCE((SELECT risk FROM g WHERE code = COALESCE(mo.channel, 'NO_TXN')), 2) AS most_common_channel_group,
       COALESCE((SELECT risk FROM g WHERE code = COALESCE(le.channel, 'NO_TXN')), 2) AS least_common_channel_group
FROM a LEFT JOIN mo ON a.account_id = mo.account_id LEFT JOIN le ON a.account_id = le.account_id
