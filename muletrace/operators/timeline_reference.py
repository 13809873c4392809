"""DuckDB reference SQL for the monthly timeline and the jobs built on it.

Each constant is a standalone query over the raw tables (``bank_txns``,
``txn_details``, ``mule_scores``) that states what the matching Spark job
returns; the tests run both and compare the rows.
"""

from __future__ import annotations

import os

from muletrace.config import WEIGHTS_FULL
from muletrace.operators import timeline


def _read(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


MONTHLY_TIMELINE = _read("monthly_timeline")


def _block(columns: tuple[str, ...]) -> str:
    return f"SELECT account_id, year_month, {', '.join(columns)} FROM ({MONTHLY_TIMELINE}) AS tl"


MONTHLY_VOLUME = _block(timeline.VOLUME)
MONTHLY_FLOWS = _block(timeline.FLOWS)
MONTHLY_COUNTERPARTIES = _block(timeline.COUNTERPARTIES)
MONTHLY_PATTERNS = _block(timeline.PATTERNS)
MONTHLY_ACTIVITY = _block(timeline.ACTIVITY)
MONTHLY_CHANNEL_MIX = _block(timeline.CHANNEL_MIX)
MONTHLY_GEO = _block(timeline.GEO)
MONTHLY_DAILY_PEAKS = _block(timeline.DAILY_PEAKS)
MONTHLY_BALANCE = _block(timeline.BALANCE)
MONTHLY_IP_CHANGES = _block(timeline.IP_CHANGES)
PASSTHROUGH_ACCOUNT_MONTHS = _block(
    ("monthly_txn_count", "monthly_total_amount", "monthly_credit", "monthly_debit", "monthly_net_flow",
     "monthly_passthrough_ratio")
)

MONTHLY_ACCOUNT_ROLLUP = f"""
SELECT year_month, count(*) AS active_accounts, sum(monthly_txn_count) AS transactions,
       sum(monthly_total_amount) AS total_amount, sum(monthly_structuring_count) AS structuring,
       sum(monthly_night_txn_count) AS night_txns,
       count(*) FILTER (WHERE monthly_passthrough_ratio >= 0.9 AND monthly_credit > 0 AND monthly_debit > 0)
           AS passthrough_accounts
FROM ({MONTHLY_TIMELINE}) AS tl GROUP BY year_month"""

MULES_WITHOUT_TIMELINE = f"""
SELECT DISTINCT account_id FROM mule_scores
WHERE NOT (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) AND CAST(is_mule AS DOUBLE) >= 0.5
  AND account_id NOT IN (SELECT account_id FROM ({MONTHLY_TIMELINE}) AS tl)"""

# The weighted month score: each feature clipped at 0, divided by its maximum over the mules' months.
_TERMS = " + ".join(
    f"{w} * CASE WHEN mx.{c} > 0 THEN greatest(COALESCE(f.{c}, 0), 0) / mx.{c} "
    f"ELSE greatest(COALESCE(f.{c}, 0), 0) END"
    for c, w in WEIGHTS_FULL
)
_MAXIMA = ", ".join(f"max(greatest(COALESCE({c}, 0), 0)) AS {c}" for c, _ in WEIGHTS_FULL)
_TOTAL = sum(w for _, w in WEIGHTS_FULL)

MONTH_ANOMALY_SCORES = f"""
WITH tl AS ({MONTHLY_TIMELINE}),
mules AS (SELECT DISTINCT account_id FROM mule_scores
          WHERE NOT (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) AND CAST(is_mule AS DOUBLE) >= 0.5),
f AS (SELECT * FROM tl WHERE account_id IN (SELECT account_id FROM mules)),
mx AS (SELECT {_MAXIMA} FROM f),
sc AS (SELECT f.account_id, f.year_month, round_even(({_TERMS}) / {_TOTAL}, 6) AS fraud_score FROM f, mx),
b AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY year_month)
                <= least(3, greatest(1, count(*) OVER (PARTITION BY account_id) - 1)) AS is_baseline FROM sc),
st AS (SELECT account_id, median(fraud_score) AS med,
              quantile_cont(fraud_score, 0.75) - quantile_cont(fraud_score, 0.25) AS iqr
       FROM b WHERE is_baseline GROUP BY account_id),
md AS (SELECT b.account_id, median(abs(b.fraud_score - st.med)) AS mad
       FROM b JOIN st USING (account_id) WHERE b.is_baseline GROUP BY b.account_id),
sc2 AS (SELECT st.account_id, st.med,
               CASE WHEN iqr >= 1e-9 THEN iqr WHEN 1.4826 * mad >= 1e-9 THEN 1.4826 * mad ELSE 1e-9 END AS scale
        FROM st JOIN md USING (account_id)),
z AS (SELECT b.*, round_even(sc2.med, 6) AS baseline_median,
             round_even(least(greatest((b.fraud_score - sc2.med) / sc2.scale, -20), 20), 4) AS zscore
      FROM b LEFT JOIN sc2 USING (account_id))
SELECT account_id, year_month, fraud_score, is_baseline, baseline_median, zscore,
       COALESCE(zscore >= 2, false) AS is_suspicious
FROM z"""

SUSPICIOUS_WINDOWS_ROBUST = f"""
WITH m AS ({MONTH_ANOMALY_SCORES}),
tl AS (SELECT account_id, year_month, month_first_txn, month_last_txn FROM ({MONTHLY_TIMELINE}) AS t),
j AS (SELECT m.*, COALESCE(tl.month_first_txn, CAST(m.year_month || '-01' AS TIMESTAMP)) AS fst,
             COALESCE(tl.month_last_txn, CAST(last_day(CAST(m.year_month || '-01' AS DATE)) AS TIMESTAMP)) AS lst
      FROM m JOIN tl USING (account_id, year_month)),
w AS (SELECT account_id, min(fst) FILTER (WHERE is_suspicious) AS s, max(lst) FILTER (WHERE is_suspicious) AS e,
             count(*) FILTER (WHERE is_suspicious) AS k, max(zscore) AS p FROM j GROUP BY account_id),
s AS (SELECT account_id, CASE WHEN (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))) THEN NULL ELSE CAST(is_mule AS DOUBLE) END AS is_mule
      FROM mule_scores)
SELECT s.account_id, s.is_mule,
       CASE WHEN s.is_mule >= 0.5 THEN w.s END AS suspicious_start,
       CASE WHEN s.is_mule >= 0.5 THEN w.e END AS suspicious_end,
       CASE WHEN s.is_mule >= 0.5 AND w.account_id IS NOT NULL THEN w.k ELSE 0 END AS suspicious_months,
       CASE WHEN s.is_mule >= 0.5 THEN round_even(w.p, 3) END AS peak_zscore,
       CASE WHEN s.is_mule >= 0.5 AND w.account_id IS NULL THEN 'no_timeline_data'
            WHEN s.is_mule >= 0.5 AND w.k = 0 THEN 'no_anomaly_found'
            WHEN s.is_mule >= 0.5 AND w.k >= 3 AND w.p >= 5 THEN 'high'
            WHEN s.is_mule >= 0.5 AND (w.k >= 2 OR w.p >= 3) THEN 'medium'
            WHEN s.is_mule >= 0.5 THEN 'low'
            ELSE 'not_mule' END AS confidence
FROM s LEFT JOIN w ON s.account_id = w.account_id"""

# The cleaning steps of the timeline statement (parsed, clean and flagged rows), reused below.
_CLEAN_ROWS = MONTHLY_TIMELINE.split("), ordered AS (")[0] + ")"

BALANCE_EXCEPTIONS = f"""
{_CLEAN_ROWS},
o AS (SELECT transaction_id, account_id, ts, year_month, balance_after,
             lag(balance_after) OVER (PARTITION BY account_id ORDER BY ts, transaction_id) AS prev_balance,
             CASE WHEN is_credit THEN amount ELSE -amount END AS signed_amount
      FROM flagged)
SELECT transaction_id, account_id, ts, year_month, balance_after, prev_balance, signed_amount,
       balance_after - prev_balance - signed_amount AS difference
FROM o WHERE balance_after IS NOT NULL AND prev_balance IS NOT NULL
  AND abs(balance_after - prev_balance - signed_amount) > 1.0"""

WINDOW_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_mule >= 0.5) AS mule_rows,
       count(suspicious_start) AS windows_found,
       count(*) FILTER (WHERE confidence = 'high') AS high, count(*) FILTER (WHERE confidence = 'medium') AS medium,
       count(*) FILTER (WHERE confidence = 'low') AS low,
       count(*) FILTER (WHERE confidence = 'no_anomaly_found') AS no_anomaly_found,
       count(*) FILTER (WHERE confidence = 'no_timeline_data') AS no_timeline_data,
       count(*) FILTER (WHERE confidence = 'not_mule') AS not_mule
FROM ({SUSPICIOUS_WINDOWS_ROBUST}) AS w"""

TOP_SUSPECTS = f"""
SELECT * FROM ({SUSPICIOUS_WINDOWS_ROBUST}) AS w WHERE suspicious_start IS NOT NULL
ORDER BY is_mule DESC NULLS LAST, peak_zscore DESC NULLS LAST, account_id, suspicious_start LIMIT 15"""

BUILD_SUBMISSION = f"""
WITH w AS ({SUSPICIOUS_WINDOWS_ROBUST}),
s AS (SELECT account_id, max(is_mule) AS is_mule FROM w WHERE is_mule IS NOT NULL GROUP BY account_id),
d AS (SELECT account_id, is_mule, min(suspicious_start) AS a, max(suspicious_end) AS b FROM w
      WHERE suspicious_start IS NOT NULL GROUP BY account_id, is_mule)
SELECT c.account_id, s.is_mule, CASE WHEN s.is_mule >= 0.5 THEN d.a END AS suspicious_start,
       CASE WHEN s.is_mule >= 0.5 THEN d.b END AS suspicious_end
FROM scoring_accounts c LEFT JOIN s ON c.account_id = s.account_id
LEFT JOIN d ON d.account_id = c.account_id AND d.is_mule = s.is_mule"""

SUSPICIOUS_WINDOWS_ZSCORE = MONTH_ANOMALY_SCORES.split("st AS (SELECT account_id, median")[0] + f"""
st AS (SELECT account_id, avg(fraud_score) AS mu, stddev_samp(fraud_score) AS sd FROM b WHERE is_baseline GROUP BY account_id),
z AS (SELECT b.*, round_even((b.fraud_score - st.mu) /
             CASE WHEN st.sd IS NULL OR st.sd < 1e-9 THEN 1e-9 ELSE st.sd END, 4) AS zscore
      FROM b JOIN st USING (account_id)),
tl2 AS (SELECT account_id, year_month, month_first_txn, month_last_txn FROM tl),
j AS (SELECT z.*, COALESCE(tl2.month_first_txn, CAST(z.year_month || '-01' AS TIMESTAMP)) AS fst,
             COALESCE(tl2.month_last_txn, CAST(last_day(CAST(z.year_month || '-01' AS DATE)) AS TIMESTAMP)) AS lst,
             z.zscore >= 2 AS flag
      FROM z JOIN tl2 USING (account_id, year_month)),
w AS (SELECT account_id, min(fst) FILTER (WHERE flag) AS s, max(lst) FILTER (WHERE flag) AS e,
             count(*) FILTER (WHERE flag) AS k, max(zscore) AS p FROM j GROUP BY account_id),
ms AS (SELECT account_id, CAST(is_mule AS DOUBLE) AS is_mule FROM mule_scores
       WHERE is_mule IS NOT NULL AND NOT (isnan(CAST(is_mule AS DOUBLE)) OR NOT (isfinite(CAST(is_mule AS DOUBLE)) OR isinf(CAST(is_mule AS DOUBLE)))))
SELECT ms.account_id, ms.is_mule,
       CASE WHEN ms.is_mule >= 0.5 THEN w.s END AS suspicious_start,
       CASE WHEN ms.is_mule >= 0.5 THEN w.e END AS suspicious_end,
       CASE WHEN ms.is_mule >= 0.5 THEN w.k ELSE 0 END AS suspicious_months,
       CASE WHEN ms.is_mule >= 0.5 THEN round_even(w.p, 3) END AS peak_zscore,
       CASE WHEN ms.is_mule < 0.5 THEN 'not_mule'
            WHEN w.k = 0 THEN 'no_anomaly_found'
            WHEN w.k >= 3 AND w.p >= 5 THEN 'high'
            WHEN w.k >= 2 OR w.p >= 3 THEN 'medium'
            ELSE 'low' END AS confidence
FROM ms LEFT JOIN w ON ms.account_id = w.account_id
WHERE ms.is_mule < 0.5 OR w.account_id IS NOT NULL"""

# The longest gap between active months of each account, and the unbroken months after it.
DORMANT_ACTIVATION = f"""
WITH months AS (
    SELECT account_id, year_month, monthly_txn_count AS txns, monthly_total_amount AS amount,
           CAST(left(year_month, 4) AS INT) * 12 + CAST(right(year_month, 2) AS INT) AS m
    FROM ({MONTHLY_TIMELINE}) AS tl
),
gaps AS (
    SELECT a.account_id, a.m AS back, a.year_month, max(b.m) AS last_m, max(b.year_month) AS last_month,
           sum(b.txns) / count(*) AS prior
    FROM months a JOIN months b ON a.account_id = b.account_id AND b.m < a.m
    GROUP BY ALL HAVING a.m - max(b.m) > 1
),
longest AS (
    SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY back - last_m DESC, back DESC) = 1
),
burst AS (
    SELECT l.account_id, count(*) AS months, sum(c.txns) AS txns, sum(c.amount) AS amount
    FROM longest l JOIN months c ON c.account_id = l.account_id AND c.m >= l.back
    WHERE (SELECT count(*) FROM months d WHERE d.account_id = l.account_id AND d.m BETWEEN l.back AND c.m) = c.m - l.back + 1
    GROUP BY l.account_id
)
SELECT account_id, back - last_m - 1 AS dormant_months, last_month AS last_active_month, year_month AS reactivated_month,
       months AS burst_months, txns AS burst_txns, amount AS burst_amount, prior AS prior_txns_per_month,
       txns / months / prior AS burst_ratio, is_mule
FROM longest JOIN burst USING (account_id) LEFT JOIN mule_labels USING (account_id)
"""
