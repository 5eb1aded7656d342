"""Reference SQL for DuckDB, written from the literal definitions of the results.

Each constant is a query over the input tables registered as views under
their own names (``card_txn_hist``, ``card_txn_recent``, ``card_status_hist``,
``card_status_recent``, ``camera_frames``, ``frame_detections``,
``detector_classes``). They use cross joins and recursion where the Spark
jobs use rewrites, so the tests compare the two. Ratios use the same exact
half-up integer rounding as the jobs.
"""

from __future__ import annotations

TXN_COLUMNS = (
    "id, transaction_datetime, fraud_classification_datetime, fraud_sp, operation_amount, "
    "response_status_cde, authorisation_response_cde, fraud_acceptor_cde, merchant_name, mcc, pan_encrypted"
)


def r4(num: str, den: str, shift: int = 4) -> str:
    """SQL for num/den rounded half up to 4 places; num and den are integer unit counts."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST((2 * CAST({num} AS HUGEINT) * {10**shift} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / 10000.0 END)"
    )


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


BASE = f"""
txn AS (
  SELECT {TXN_COLUMNS} FROM card_txn_hist
  UNION ALL
  SELECT {TXN_COLUMNS} FROM card_txn_recent
),
lab AS (
  SELECT *,
    CASE WHEN fraud_sp IS NULL OR isnan(fraud_sp) THEN 0 WHEN fraud_sp > 0 THEN 1 ELSE -1 END AS fraud_label,
    CAST(transaction_datetime AS DATE) AS day,
    CAST(fraud_classification_datetime AS DATE) AS known_day
  FROM txn
),
t AS (
  SELECT *,
    CASE WHEN fraud_label = 1 THEN operation_amount ELSE CAST(0 AS DECIMAL(18,2)) END AS fraud_amount,
    CASE WHEN response_status_cde = 'ACCP' THEN 1 ELSE 0 END AS transaction_accepted,
    CASE WHEN fraud_label = 1 AND response_status_cde = 'ACCP' THEN operation_amount ELSE CAST(0 AS DECIMAL(18,2)) END AS y
  FROM lab
),
td AS (SELECT DISTINCT day AS target_day FROM t)
"""

S_CTE = """
s AS (
  SELECT td.target_day, t.day, CAST(SUM(t.y) AS DECIMAL(28,2)) AS daily_fraud_sum
  FROM t JOIN td ON t.day < td.target_day AND t.known_day <= td.target_day
  GROUP BY 1, 2
)
"""


def _rolling(w: int) -> str:
    return f"""
SELECT target_day,
  CAST(SUM(daily_fraud_sum) AS DOUBLE) / COUNT(*) AS rolling_mean_{w},
  MAX(daily_fraud_sum) AS rolling_max_{w},
  MIN(daily_fraud_sum) AS rolling_min_{w},
  CAST(SUM(daily_fraud_sum) AS DECIMAL(28,2)) AS rolling_sum_{w},
  STDDEV_SAMP(CAST(daily_fraud_sum AS DOUBLE)) AS rolling_std_{w}
FROM s WHERE datediff('day', day, target_day) BETWEEN 1 AND {w}
GROUP BY target_day
"""


def _lag(k: int) -> str:
    return f"SELECT target_day, daily_fraud_sum AS lag_{k} FROM s WHERE datediff('day', day, target_day) = {k}"


KNOWN_CTE = f"""
r7 AS ({_rolling(7)}),
r14 AS ({_rolling(14)}),
l1 AS ({_lag(1)}),
l7 AS ({_lag(7)}),
l14 AS ({_lag(14)}),
kh AS (
  SELECT td.target_day AS day,
    rolling_mean_7, rolling_max_7, rolling_min_7, rolling_sum_7, rolling_std_7,
    rolling_mean_14, rolling_max_14, rolling_min_14, rolling_sum_14, rolling_std_14,
    lag_1, lag_7, lag_14
  FROM td
  LEFT JOIN r7 ON r7.target_day = td.target_day
  LEFT JOIN r14 ON r14.target_day = td.target_day
  LEFT JOIN l1 ON l1.target_day = td.target_day
  LEFT JOIN l7 ON l7.target_day = td.target_day
  LEFT JOIN l14 ON l14.target_day = td.target_day
)
"""

KNOWN_COLS = [
    "rolling_mean_7", "rolling_max_7", "rolling_min_7", "rolling_sum_7", "rolling_std_7",
    "rolling_mean_14", "rolling_max_14", "rolling_min_14", "rolling_sum_14", "rolling_std_14",
    "lag_1", "lag_7", "lag_14",
]

FRAUD_LABEL_SQL = f"WITH {BASE} SELECT id, fraud_label FROM t"

TARGET_AMOUNTS_SQL = f"WITH {BASE} SELECT id, fraud_label, fraud_amount, transaction_accepted, y AS fraud_amount_accepted FROM t"

CALENDAR_FEATURES_SQL = f"""WITH {BASE}
SELECT id, day, month(transaction_datetime) AS month, hour(transaction_datetime) AS hour,
  dayofweek(transaction_datetime) + 1 AS weekday, dayofmonth(transaction_datetime) AS day_of_month,
  sin(2 * pi() * month(transaction_datetime) / 12.0) AS month_sin, cos(2 * pi() * month(transaction_datetime) / 12.0) AS month_cos,
  sin(2 * pi() * dayofmonth(transaction_datetime) / 31.0) AS dom_sin, cos(2 * pi() * dayofmonth(transaction_datetime) / 31.0) AS dom_cos,
  CASE WHEN dayofweek(transaction_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM t"""

_CODE = "TRY_CAST(trim(authorisation_response_cde) AS INTEGER)"
RESPONSE_CODE_FLAGS_SQL = f"""WITH {BASE}
SELECT id,
  CASE WHEN {_CODE} = 65 THEN 1 ELSE 0 END AS number_tx_exceeded,
  CASE WHEN {_CODE} = 61 THEN 1 ELSE 0 END AS cash_withdrawal_exceeded,
  CASE WHEN {_CODE} = 14 THEN 1 ELSE 0 END AS card_number_invalid,
  CASE WHEN {_CODE} = 55 THEN 1 ELSE 0 END AS invalid_pin,
  CASE WHEN {_CODE} = 82 THEN 1 ELSE 0 END AS invalid_cvv
FROM t"""

REMOTE_FLAG_SQL = f"""WITH {BASE}
SELECT id, CASE WHEN fraud_acceptor_cde IS NULL THEN NULL WHEN starts_with(fraud_acceptor_cde, 'REMOTE') THEN 1 ELSE 0 END AS is_remote FROM t"""

TARGET_DAYS_SQL = f"WITH {BASE} SELECT target_day AS day FROM td"

AS_KNOWN_DAILY_SQL = f"WITH {BASE}, {S_CTE} SELECT target_day, day, daily_fraud_sum FROM s"

ROLLING_KNOWN_7_SQL = f"WITH {BASE}, {S_CTE} {_rolling(7)}"
ROLLING_KNOWN_14_SQL = f"WITH {BASE}, {S_CTE} {_rolling(14)}"
LAG_KNOWN_1_SQL = f"WITH {BASE}, {S_CTE} {_lag(1)}"
LAG_KNOWN_7_SQL = f"WITH {BASE}, {S_CTE} {_lag(7)}"
LAG_KNOWN_14_SQL = f"WITH {BASE}, {S_CTE} {_lag(14)}"
KNOWN_HISTORY_FEATURES_SQL = f"WITH {BASE}, {S_CTE}, {KNOWN_CTE} SELECT * FROM kh"

_BACKFILL = ",\n  ".join(
    f"COALESCE({c}, (SELECT {c} FROM kh k2 WHERE k2.day > kh.day AND k2.{c} IS NOT NULL ORDER BY k2.day LIMIT 1)) AS {c}"
    for c in KNOWN_COLS
)
KNOWN_HISTORY_BACKFILLED_SQL = f"WITH {BASE}, {S_CTE}, {KNOWN_CTE} SELECT day,\n  {_BACKFILL}\nFROM kh"

DAILY_FRAUD_KNOWN_WEEK_SQL = f"""WITH {BASE},
daily AS (SELECT day, CAST(SUM(y) AS DECIMAL(28,2)) AS fraud_amount_accepted FROM t GROUP BY day),
week AS (
  SELECT td.target_day AS day, CAST(SUM(t.y) AS DECIMAL(28,2)) AS known_sum_7
  FROM td JOIN t ON datediff('day', t.day, td.target_day) BETWEEN 1 AND 7 AND t.known_day <= td.target_day
  GROUP BY 1
)
SELECT daily.day, fraud_amount_accepted, known_sum_7 FROM daily LEFT JOIN week USING (day)"""

ROLLING_KNOWN_BY_MCC_SQL = f"""WITH {BASE},
tdm AS (SELECT DISTINCT mcc, day AS target_day FROM t),
sm AS (
  SELECT tdm.mcc, tdm.target_day, t.day, SUM(t.y) AS v
  FROM t JOIN tdm ON t.mcc IS NOT DISTINCT FROM tdm.mcc AND t.day < tdm.target_day AND t.known_day <= tdm.target_day
  GROUP BY 1, 2, 3
)
SELECT mcc, target_day,
  CAST(SUM(v) AS DOUBLE) / COUNT(*) AS rolling_mean_7, CAST(MAX(v) AS DECIMAL(28,2)) AS rolling_max_7,
  CAST(MIN(v) AS DECIMAL(28,2)) AS rolling_min_7, CAST(SUM(v) AS DECIMAL(28,2)) AS rolling_sum_7,
  STDDEV_SAMP(CAST(v AS DOUBLE)) AS rolling_std_7
FROM sm WHERE datediff('day', day, target_day) BETWEEN 1 AND 7
GROUP BY 1, 2"""

MERCHANT_CTE = """
mf AS (SELECT merchant_name, COUNT(*) AS tx_count, MIN(day) AS first_seen_date FROM t GROUP BY merchant_name),
ms AS (
  SELECT merchant_name, tx_count, first_seen_date,
    CASE WHEN COUNT(*) OVER () = 1 THEN 0.0 ELSE CAST(RANK() OVER (ORDER BY tx_count) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS percent_rank
  FROM mf
),
msz AS (SELECT *, CASE WHEN percent_rank <= 0.05 THEN 1 ELSE 0 END AS small_merchant, CASE WHEN percent_rank <= 0.05 THEN 0 ELSE 1 END AS big_merchant FROM ms)
"""

MERCHANT_FIRST_SEEN_SQL = f"""WITH {BASE}, {MERCHANT_CTE}
SELECT t.id, t.merchant_name, t.day, mf.first_seen_date, CASE WHEN t.day = mf.first_seen_date THEN 1 ELSE 0 END AS is_new_merchant
FROM t JOIN mf ON t.merchant_name IS NOT DISTINCT FROM mf.merchant_name"""

MERCHANT_FREQUENCY_SQL = f"WITH {BASE}, {MERCHANT_CTE} SELECT merchant_name, tx_count FROM mf"

MERCHANT_SIZE_CLASS_SQL = f"WITH {BASE}, {MERCHANT_CTE} SELECT merchant_name, tx_count, percent_rank, small_merchant, big_merchant FROM msz"

MCC_CTE = f"""
tr AS (
  SELECT mcc, CASE WHEN fraud_sp IS NULL OR isnan(fraud_sp) THEN 0 WHEN fraud_sp > 0 THEN 1 ELSE -1 END AS fraud_label
  FROM card_txn_hist
),
rates AS (
  SELECT mcc, {r4("100 * COUNT(*) FILTER (WHERE fraud_label = 1)", "COUNT(*)")} AS mcc_fraud_rate FROM tr GROUP BY mcc
),
ranked AS (SELECT mcc, mcc_fraud_rate, CAST(DENSE_RANK() OVER (ORDER BY mcc_fraud_rate) AS INTEGER) AS fraud_risk_rank FROM rates),
thr AS (
  SELECT MIN(mcc_fraud_rate) AS threshold FROM rates r1
  WHERE (SELECT COUNT(*) FROM rates r2 WHERE r2.mcc_fraud_rate <= r1.mcc_fraud_rate) >= 0.95 * (SELECT COUNT(*) FROM rates)
),
flags AS (
  SELECT mcc, mcc_fraud_rate, threshold, CASE WHEN mcc_fraud_rate >= threshold THEN 1 ELSE 0 END AS is_high_risk_merchant
  FROM rates CROSS JOIN thr
),
profile AS (
  SELECT ranked.mcc, ranked.mcc_fraud_rate, fraud_risk_rank, is_high_risk_merchant
  FROM ranked JOIN flags ON ranked.mcc IS NOT DISTINCT FROM flags.mcc
)
"""

MCC_FRAUD_RATE_SQL = f"WITH {BASE}, {MCC_CTE} SELECT mcc, mcc_fraud_rate FROM rates"
MCC_RISK_RANK_SQL = f"WITH {BASE}, {MCC_CTE} SELECT mcc, mcc_fraud_rate, fraud_risk_rank FROM ranked"
HIGH_RISK_MCC_SQL = f"WITH {BASE}, {MCC_CTE} SELECT mcc, mcc_fraud_rate, threshold, is_high_risk_merchant FROM flags"
MCC_RISK_PROFILE_SQL = f"WITH {BASE}, {MCC_CTE} SELECT * FROM profile"

CANCEL_CTE = """
card_log AS (SELECT * FROM card_status_hist UNION ALL SELECT * FROM card_status_recent),
cancels AS (
  SELECT CAST(transaction_datetime AS DATE) AS day, COUNT(*) AS cancelled_count
  FROM card_log WHERE new_card_status IN ('06', '09') GROUP BY 1
)
"""

DAILY_CANCELLATIONS_SQL = f"WITH {CANCEL_CTE} SELECT day, cancelled_count FROM cancels"

LOAD_CARD_STATUS_SQL = "SELECT * FROM card_status_hist UNION ALL SELECT * FROM card_status_recent"

LOAD_TRANSACTIONS_SQL = f"SELECT {TXN_COLUMNS} FROM card_txn_hist UNION ALL SELECT {TXN_COLUMNS} FROM card_txn_recent"

TXN_ENRICHMENT_SQL = f"""WITH {BASE}, {MERCHANT_CTE}, {MCC_CTE}, {CANCEL_CTE}
SELECT t.id, t.day, msz.small_merchant, msz.big_merchant, profile.fraud_risk_rank,
  CAST(t.operation_amount * profile.fraud_risk_rank AS DECIMAL(29,2)) AS penalized_operation_amount,
  COALESCE(profile.is_high_risk_merchant, 0) AS is_high_risk_merchant,
  CASE WHEN fraud_acceptor_cde IS NULL THEN NULL WHEN starts_with(fraud_acceptor_cde, 'REMOTE') THEN 1 ELSE 0 END AS is_remote,
  cancels.cancelled_count AS daily_cancelled_count
FROM t
LEFT JOIN msz ON t.merchant_name = msz.merchant_name
LEFT JOIN profile ON t.mcc = profile.mcc
LEFT JOIN cancels ON t.day = cancels.day"""

DAILY_CTE = f"""
enr AS (
  SELECT t.*, msz.small_merchant, msz.big_merchant, mf.first_seen_date, profile.fraud_risk_rank,
    COALESCE(profile.is_high_risk_merchant, 0) AS hr,
    CASE WHEN fraud_acceptor_cde IS NULL THEN NULL WHEN starts_with(fraud_acceptor_cde, 'REMOTE') THEN 1 ELSE 0 END AS is_remote,
    {_CODE} AS code
  FROM t
  LEFT JOIN msz ON t.merchant_name = msz.merchant_name
  LEFT JOIN mf ON t.merchant_name IS NOT DISTINCT FROM mf.merchant_name
  LEFT JOIN profile ON t.mcc = profile.mcc
),
dd AS (
  SELECT day,
    COUNT(*) AS total_tx,
    CAST(SUM(y) AS DECIMAL(28,2)) AS fraud_amount_accepted,
    CAST(SUM(operation_amount) AS DECIMAL(28,2)) AS total_operation_amount,
    COUNT(DISTINCT pan_encrypted) AS unique_cards,
    COUNT(DISTINCT merchant_name) AS unique_merchants,
    COUNT(DISTINCT mcc) AS mcc_distinct_counts,
    COUNT(DISTINCT concat_ws('_', pan_encrypted, merchant_name)) AS unique_merchant_card_pairs,
    COUNT(*) FILTER (WHERE response_status_cde = 'RJCT') AS total_rejected,
    COUNT(*) FILTER (WHERE response_status_cde = 'ACCP') AS total_accepted,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE small_merchant = 1), 0) AS DECIMAL(28,2)) AS small_merchant_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE big_merchant = 1), 0) AS DECIMAL(28,2)) AS big_merchant_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE day = first_seen_date), 0) AS DECIMAL(28,2)) AS new_merchant_amount,
    COUNT(*) FILTER (WHERE day = first_seen_date) AS new_merchant_tx,
    CAST(SUM(operation_amount * fraud_risk_rank) AS DECIMAL(38,2)) AS penalized_total_operation_amount,
    COUNT(*) FILTER (WHERE hr = 1) AS high_risk_rows,
    CAST(SUM(is_remote) AS BIGINT) AS remote_tx,
    COUNT(*) FILTER (WHERE code = 65) AS s65, COUNT(*) FILTER (WHERE code = 61) AS s61, COUNT(*) FILTER (WHERE code = 14) AS s14,
    COUNT(*) FILTER (WHERE code = 55) AS s55, COUNT(*) FILTER (WHERE code = 82) AS s82,
    COUNT(*) FILTER (WHERE mcc = '6051') AS mcc_6051_count,
    COUNT(*) FILTER (WHERE mcc = '4829') AS mcc_4829_count,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '6051'), 0) AS DECIMAL(28,2)) AS mcc_6051_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '4829'), 0) AS DECIMAL(28,2)) AS mcc_4829_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '7995'), 0) AS DECIMAL(28,2)) AS mcc_7995_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '5999'), 0) AS DECIMAL(28,2)) AS mcc_5999_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '4722'), 0) AS DECIMAL(28,2)) AS mcc_4722_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE mcc = '5944'), 0) AS DECIMAL(28,2)) AS mcc_5944_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE contains(lower(merchant_name), 'vinted')), 0) AS DECIMAL(28,2)) AS vinted_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE contains(lower(merchant_name), 'binance.com')), 0) AS DECIMAL(28,2)) AS binance_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE contains(lower(merchant_name), 'bifinity')), 0) AS DECIMAL(28,2)) AS bifinity_amount,
    CAST(COALESCE(SUM(operation_amount) FILTER (WHERE merchant_name = 'BETANO PT'), 0) AS DECIMAL(28,2)) AS betano_pt_amount
  FROM enr GROUP BY day
),
daily AS (
  SELECT dd.*,
    CASE WHEN dayofweek(dd.day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    {r4(cents("total_operation_amount"), "total_tx", 2)} AS amount_transaction_ratio,
    {r4(cents("total_operation_amount"), "unique_cards", 2)} AS avg_unique_card_amount,
    {r4("total_tx", "unique_merchants")} AS avg_transaction_per_merchant,
    {r4("total_rejected", "unique_merchants")} AS avg_rejected_tx_merchant,
    {r4("total_rejected", "total_accepted")} AS rejected_accepted_ratio,
    {r4(cents("penalized_total_operation_amount"), "unique_cards", 2)} AS avg_pen_amount_per_card,
    {r4(cents("penalized_total_operation_amount"), cents("total_operation_amount"))} AS avg_pen_amount_norm,
    {r4("high_risk_rows", "total_tx")} AS high_risk_tx_ratio,
    {r4("remote_tx", "total_tx")} AS remote_ratio,
    cancels.cancelled_count * total_tx AS total_cancellations,
    cancels.cancelled_count AS cancelled_count,
    sin(2 * pi() * month(dd.day) / 12.0) AS month_sin, cos(2 * pi() * month(dd.day) / 12.0) AS month_cos,
    sin(2 * pi() * dayofmonth(dd.day) / 31.0) AS day_of_month_sin, cos(2 * pi() * dayofmonth(dd.day) / 31.0) AS day_of_month_cos
  FROM dd LEFT JOIN cancels ON dd.day = cancels.day
)
"""

_DAILY = f"WITH {BASE}, {MERCHANT_CTE}, {MCC_CTE}, {CANCEL_CTE}, {DAILY_CTE}"

DAILY_VOLUME_SQL = f"{_DAILY} SELECT day, is_weekend, total_tx, fraud_amount_accepted, total_operation_amount, amount_transaction_ratio FROM daily"
DAILY_DISTINCTS_SQL = f"{_DAILY} SELECT day, unique_cards, unique_merchants, mcc_distinct_counts, unique_merchant_card_pairs FROM daily"
DAILY_INTENSITY_SQL = f"{_DAILY} SELECT day, avg_unique_card_amount, avg_transaction_per_merchant FROM daily"
DAILY_ACCEPTANCE_SQL = f"{_DAILY} SELECT day, total_rejected, total_accepted, avg_rejected_tx_merchant, rejected_accepted_ratio FROM daily"
DAILY_MERCHANT_MIX_SQL = f"{_DAILY} SELECT day, small_merchant_amount, big_merchant_amount, new_merchant_amount, new_merchant_tx FROM daily"
DAILY_RISK_SQL = f"{_DAILY} SELECT day, penalized_total_operation_amount, avg_pen_amount_per_card, avg_pen_amount_norm, high_risk_tx_ratio FROM daily"
DAILY_CHANNEL_SQL = f"{_DAILY} SELECT day, remote_tx, remote_ratio, total_cancellations FROM daily"
DAILY_RESPONSE_CODES_SQL = (
    f"{_DAILY} SELECT day, total_tx AS number_tx_exceeded, total_tx AS cash_withdrawal_exceeded, "
    "total_tx AS card_number_invalid, total_tx AS invalid_pin, total_tx AS invalid_cvv FROM daily"
)
DAILY_RESPONSE_CODE_SUMS_SQL = (
    f"{_DAILY} SELECT day, s65 AS number_tx_exceeded, s61 AS cash_withdrawal_exceeded, s14 AS card_number_invalid, "
    "s55 AS invalid_pin, s82 AS invalid_cvv FROM daily"
)
DAILY_CALENDAR_SQL = f"{_DAILY} SELECT day, month_sin, month_cos, day_of_month_sin, day_of_month_cos FROM daily"
DAILY_MCC_WATCHLIST_SQL = (
    f"{_DAILY} SELECT day, mcc_6051_count, mcc_4829_count, mcc_6051_amount, mcc_4829_amount, mcc_7995_amount, "
    "mcc_5999_amount, mcc_4722_amount, mcc_5944_amount FROM daily"
)
DAILY_MERCHANT_WATCHLIST_SQL = f"{_DAILY} SELECT day, vinted_amount, binance_amount, bifinity_amount, betano_pt_amount FROM daily"

DELAY_CTE = """
ld AS (
  SELECT id,
    (epoch(date_trunc('second', fraud_classification_datetime)) - epoch(date_trunc('second', transaction_datetime))) / 86400.0 AS label_delay_days,
    CAST(floor((epoch(date_trunc('second', fraud_classification_datetime)) - epoch(date_trunc('second', transaction_datetime))) / 86400.0) AS BIGINT) AS delay_days_rounded
  FROM card_txn_hist
  WHERE fraud_sp IS NOT NULL AND NOT isnan(fraud_sp) AND fraud_sp > 0
),
hist AS (SELECT delay_days_rounded AS delay_days, COUNT(*) AS labelled_count FROM ld GROUP BY 1),
curve AS (
  SELECT delay_days, pct_labelled FROM (
    SELECT delay_days,
      100.0 * SUM(labelled_count) OVER (ORDER BY delay_days NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(labelled_count) OVER () AS pct_labelled
    FROM hist
  ) WHERE delay_days >= 0
),
curve_valid AS (
  SELECT delay_days,
    100.0 * SUM(labelled_count) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(labelled_count) OVER () AS pct_labelled
  FROM hist WHERE delay_days >= 0
)
"""

LABEL_DELAY_SQL = f"WITH {DELAY_CTE} SELECT id, label_delay_days, delay_days_rounded FROM ld"
DELAY_HISTOGRAM_SQL = f"WITH {DELAY_CTE} SELECT delay_days, labelled_count FROM hist"
LABEL_CURVE_SQL = f"WITH {DELAY_CTE} SELECT delay_days, pct_labelled FROM curve"
LABEL_CURVE_VALID_ONLY_SQL = f"WITH {DELAY_CTE} SELECT delay_days, pct_labelled FROM curve_valid"

LABEL_CURVE_BY_CHANNEL_SQL = """WITH ld AS (
  SELECT fraud_acceptor_cde,
    CAST(floor((epoch(date_trunc('second', fraud_classification_datetime)) - epoch(date_trunc('second', transaction_datetime))) / 86400.0) AS BIGINT) AS delay_days
  FROM card_txn_hist
  WHERE fraud_sp IS NOT NULL AND NOT isnan(fraud_sp) AND fraud_sp > 0
),
cuts AS (SELECT DISTINCT fraud_acceptor_cde, delay_days FROM ld WHERE delay_days >= 0)
SELECT c.fraud_acceptor_cde, c.delay_days,
  100.0 * (SELECT COUNT(*) FROM ld WHERE ld.fraud_acceptor_cde IS NOT DISTINCT FROM c.fraud_acceptor_cde AND (ld.delay_days IS NULL OR ld.delay_days <= c.delay_days))
        / (SELECT COUNT(*) FROM ld WHERE ld.fraud_acceptor_cde IS NOT DISTINCT FROM c.fraud_acceptor_cde) AS pct_labelled
FROM cuts c"""

CORRECTED_CTE = """
dy AS (SELECT day, CAST(SUM(y) AS DECIMAL(28,2)) AS fraud_amount_accepted FROM t GROUP BY day),
aged AS (
  SELECT day, fraud_amount_accepted,
    CAST(CASE WHEN (SELECT MAX(delay_days) FROM curve) IS NULL THEN NULL
         ELSE LEAST(datediff('day', day, DATE '2025-06-06'), (SELECT MAX(delay_days) FROM curve)) END AS INTEGER) AS days_since_transaction
  FROM dy
),
ct AS (
  SELECT aged.*, curve.pct_labelled / 100.0 AS correction_factor,
    CAST(fraud_amount_accepted AS DOUBLE) / (curve.pct_labelled / 100.0) AS corrected_accepted_fraud_amount
  FROM aged LEFT JOIN curve ON curve.delay_days = aged.days_since_transaction
),
cts AS (
  SELECT aged.*, f.correction_factor,
    CAST(fraud_amount_accepted AS DOUBLE) / f.correction_factor AS corrected_accepted_fraud_amount
  FROM aged LEFT JOIN LATERAL (
    SELECT pct_labelled / 100.0 AS correction_factor FROM curve WHERE curve.delay_days <= aged.days_since_transaction
    ORDER BY delay_days DESC LIMIT 1
  ) f ON TRUE
)
"""

CORRECTED_TARGET_SQL = f"WITH {BASE}, {DELAY_CTE}, {CORRECTED_CTE} SELECT day, fraud_amount_accepted, days_since_transaction, correction_factor, corrected_accepted_fraud_amount FROM ct"
CORRECTED_TARGET_STEP_SQL = f"WITH {BASE}, {DELAY_CTE}, {CORRECTED_CTE} SELECT day, fraud_amount_accepted, days_since_transaction, correction_factor, corrected_accepted_fraud_amount FROM cts"

SPLIT_CTE = """
split AS (
  SELECT target_day AS day,
    CASE WHEN target_day BETWEEN DATE '2023-06-01' AND DATE '2024-12-31' THEN 'train'
         WHEN target_day BETWEEN DATE '2025-01-01' AND DATE '2025-04-30' THEN 'test' END AS split
  FROM td
)
"""

TIME_SPLIT_SQL = f"WITH {BASE}, {SPLIT_CTE} SELECT day, split FROM split WHERE split IS NOT NULL"

PEAKS_CTE = """
trd AS (SELECT ct.day, ct.corrected_accepted_fraud_amount FROM ct JOIN split USING (day) WHERE split = 'train' AND corrected_accepted_fraud_amount IS NOT NULL),
peaks AS (
  SELECT day, CAST(c.copy AS INTEGER) AS copy, CASE WHEN corrected_accepted_fraud_amount > 100000 THEN 1 ELSE 0 END AS is_peak, corrected_accepted_fraud_amount
  FROM trd, LATERAL (SELECT unnest(range(1, CASE WHEN corrected_accepted_fraud_amount > 100000 THEN 6 ELSE 2 END)) AS copy) c
)
"""

OVERSAMPLE_PEAKS_SQL = f"WITH {BASE}, {DELAY_CTE}, {CORRECTED_CTE}, {SPLIT_CTE}, {PEAKS_CTE} SELECT day, copy, is_peak, corrected_accepted_fraud_amount FROM peaks"

CV_FOLDS_SQL = f"""WITH {BASE}, {DELAY_CTE}, {CORRECTED_CTE}, {SPLIT_CTE}, {PEAKS_CTE},
ordered AS (SELECT day, copy, ROW_NUMBER() OVER (ORDER BY is_peak, copy, day) - 1 AS pos, COUNT(*) OVER () AS m FROM peaks)
SELECT day, copy,
  CAST(CASE WHEN pos < (m % 3) * (m // 3 + 1) THEN pos // (m // 3 + 1)
       ELSE (m % 3) + (pos - (m % 3) * (m // 3 + 1)) // (m // 3) END AS INTEGER) AS fold
FROM ordered"""

TEST_HORIZON_ROWS_SQL = f"""WITH {BASE}, {SPLIT_CTE},
te AS (SELECT day, CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS position, COUNT(*) OVER () AS n FROM split WHERE split = 'test'),
h AS (SELECT unnest([1, 7, 30]) AS horizon)
SELECT CAST(horizon AS INTEGER) AS horizon, position, day FROM te JOIN h ON position <= horizon AND horizon <= n"""

NAIVE_FORECAST_METRICS_SQL = f"""WITH {BASE}, {S_CTE}, {KNOWN_CTE}, {DELAY_CTE}, {CORRECTED_CTE}, {SPLIT_CTE},
lag7 AS (
  SELECT day, COALESCE(lag_7, (SELECT k2.lag_7 FROM kh k2 WHERE k2.day > kh.day AND k2.lag_7 IS NOT NULL ORDER BY k2.day LIMIT 1)) AS lag_7 FROM kh
),
test AS (
  SELECT ct.day,
    COALESCE(COALESCE(ct.corrected_accepted_fraud_amount,
      (SELECT c2.corrected_accepted_fraud_amount FROM ct c2 JOIN split s2 USING (day)
       WHERE s2.split = 'test' AND c2.day > ct.day AND c2.corrected_accepted_fraud_amount IS NOT NULL ORDER BY c2.day LIMIT 1)), 0.0) AS a,
    COALESCE(CAST(lag7.lag_7 AS DOUBLE), 0.0) AS p
  FROM ct JOIN split USING (day) LEFT JOIN lag7 USING (day) WHERE split = 'test'
),
numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY day) AS position, COUNT(*) OVER () AS n FROM test),
h AS (SELECT unnest([1, 7, 30]) AS horizon)
SELECT CAST(horizon AS INTEGER) AS horizon,
  AVG(abs(a - p)) AS mae,
  100.0 * AVG(CASE WHEN a = 0 AND p = 0 THEN NULL WHEN a = 0 THEN CAST('inf' AS DOUBLE) ELSE abs((a - p) / a) END) AS mape,
  AVG(abs(a - p)) AS penalized_mae
FROM numbered JOIN h ON position <= horizon AND horizon <= n
GROUP BY horizon"""

FLATTEN_DETECTIONS_SQL = """WITH b AS (
  SELECT frame_id, camera_id, frame_ts, CAST(generate_subscripts(detections, 1) - 1 AS INTEGER) AS box_index, unnest(detections) AS b
  FROM frame_detections
)
SELECT frame_id, camera_id, frame_ts, box_index, b.class_id AS class_id, c.class_name, b.conf AS conf,
  CAST(trunc(b.x1) AS INTEGER) AS x1, CAST(trunc(b.y1) AS INTEGER) AS y1, CAST(trunc(b.x2) AS INTEGER) AS x2, CAST(trunc(b.y2) AS INTEGER) AS y2,
  CASE WHEN c.class_name IS NULL THEN NULL ELSE c.class_name || ' ' || printf('%.2f', b.conf) END AS caption
FROM b LEFT JOIN detector_classes c ON c.class_id = b.class_id
WHERE b.conf > 0.1"""

SURFER_COUNT_PER_FRAME_SQL = """WITH d AS (SELECT ROW_NUMBER() OVER () AS rid, frame_id, camera_id, frame_ts, detections FROM frame_detections),
b AS (SELECT rid, unnest(detections) AS b FROM d),
c AS (
  SELECT rid, COUNT(*) AS n FROM b
  WHERE b.conf > 0.1 AND b.class_id IN (SELECT class_id FROM detector_classes WHERE class_name = 'Surfer')
  GROUP BY rid
)
SELECT frame_id, camera_id, frame_ts, CASE WHEN detections IS NULL THEN NULL ELSE CAST(COALESCE(c.n, 0) AS INTEGER) END AS surfers
FROM d LEFT JOIN c USING (rid)"""

THROTTLE_CTE = """
f AS (SELECT arg_min(camera_id, frame_ts) AS camera_id, frame_id, min(frame_ts) AS frame_ts FROM camera_frames GROUP BY frame_id),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY camera_id ORDER BY frame_ts, frame_id) AS rn FROM f),
r AS (
  SELECT camera_id, rn, frame_ts AS last_ts, -1 AS seq, FALSE AS kept FROM o WHERE rn = 1
  UNION ALL
  SELECT o.camera_id, o.rn,
    CASE WHEN o.frame_ts - r.last_ts >= INTERVAL 5 SECOND THEN o.frame_ts ELSE r.last_ts END,
    CASE WHEN o.frame_ts - r.last_ts >= INTERVAL 5 SECOND THEN r.seq + 1 ELSE r.seq END,
    o.frame_ts - r.last_ts >= INTERVAL 5 SECOND
  FROM r JOIN o ON o.camera_id = r.camera_id AND o.rn = r.rn + 1
),
kept AS (SELECT o.camera_id, CAST(r.seq AS INTEGER) AS seq, o.frame_id, o.frame_ts FROM r JOIN o USING (camera_id, rn) WHERE r.kept)
"""

THROTTLE_FRAMES_SQL = f"WITH RECURSIVE {THROTTLE_CTE} SELECT camera_id, seq, frame_id, frame_ts FROM kept"

KEPT_FRAME_FILES_SQL = f"""WITH RECURSIVE {THROTTLE_CTE},
img AS (SELECT DISTINCT frame_id, frame_ts, image.height AS height, image.width AS width FROM camera_frames)
SELECT kept.camera_id, kept.seq, kept.frame_id, printf('frame_%04d', kept.seq) AS file_name, img.height, img.width
FROM kept JOIN img USING (frame_id, frame_ts)"""

CROP_BOX_SQL = """SELECT frame_id, image.height AS height, image.width AS width,
  CAST(floor(CAST(image.height AS DOUBLE) * CAST(0.0 AS DOUBLE)) AS INTEGER) AS y1,
  CAST(floor(CAST(image.height AS DOUBLE) * CAST(1.0 AS DOUBLE)) AS INTEGER) AS y2,
  CAST(floor(CAST(image.width AS DOUBLE) * CAST(0.17 AS DOUBLE)) AS INTEGER) AS x1,
  CAST(floor(CAST(image.width AS DOUBLE) * CAST(0.83 AS DOUBLE)) AS INTEGER) AS x2
FROM camera_frames"""

READ_FRAMES_STREAM_SQL = "SELECT frame_id, camera_id, frame_ts, image FROM camera_frames"

# Query name -> reference SQL.
LIVE_CROWD_PER_MINUTE_SQL = f"""WITH counts AS (
  SELECT camera_id, frame_id, frame_ts, MAX(surfers) AS surfers FROM ({SURFER_COUNT_PER_FRAME_SQL}) GROUP BY ALL
)
SELECT camera_id, date_trunc('minute', frame_ts) AS minute, COUNT(*) AS frames, COUNT(*) - COUNT(surfers) AS failed_frames, AVG(surfers) AS avg_surfers, CAST(MAX(surfers) AS INTEGER) AS max_surfers
FROM counts GROUP BY 1, 2"""

ALL_SQL = {
    "load_transactions": LOAD_TRANSACTIONS_SQL,
    "load_card_status": LOAD_CARD_STATUS_SQL,
    "daily_fraud_known_week": DAILY_FRAUD_KNOWN_WEEK_SQL,
    "live_surfer_count_stream": SURFER_COUNT_PER_FRAME_SQL,
    "fraud_label": FRAUD_LABEL_SQL,
    "target_amounts": TARGET_AMOUNTS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "response_code_flags": RESPONSE_CODE_FLAGS_SQL,
    "remote_flag": REMOTE_FLAG_SQL,
    "target_days": TARGET_DAYS_SQL,
    "as_known_daily": AS_KNOWN_DAILY_SQL,
    "rolling_known_7": ROLLING_KNOWN_7_SQL,
    "rolling_known_14": ROLLING_KNOWN_14_SQL,
    "lag_known_1": LAG_KNOWN_1_SQL,
    "lag_known_7": LAG_KNOWN_7_SQL,
    "lag_known_14": LAG_KNOWN_14_SQL,
    "known_history_features": KNOWN_HISTORY_FEATURES_SQL,
    "known_history_backfilled": KNOWN_HISTORY_BACKFILLED_SQL,
    "rolling_known_by_mcc": ROLLING_KNOWN_BY_MCC_SQL,
    "merchant_first_seen": MERCHANT_FIRST_SEEN_SQL,
    "merchant_frequency": MERCHANT_FREQUENCY_SQL,
    "merchant_size_class": MERCHANT_SIZE_CLASS_SQL,
    "mcc_fraud_rate": MCC_FRAUD_RATE_SQL,
    "mcc_risk_rank": MCC_RISK_RANK_SQL,
    "high_risk_mcc": HIGH_RISK_MCC_SQL,
    "mcc_risk_profile": MCC_RISK_PROFILE_SQL,
    "daily_cancellations": DAILY_CANCELLATIONS_SQL,
    "txn_enrichment": TXN_ENRICHMENT_SQL,
    "daily_volume": DAILY_VOLUME_SQL,
    "daily_distincts": DAILY_DISTINCTS_SQL,
    "daily_intensity": DAILY_INTENSITY_SQL,
    "daily_acceptance": DAILY_ACCEPTANCE_SQL,
    "daily_merchant_mix": DAILY_MERCHANT_MIX_SQL,
    "daily_risk": DAILY_RISK_SQL,
    "daily_channel": DAILY_CHANNEL_SQL,
    "daily_response_codes": DAILY_RESPONSE_CODES_SQL,
    "daily_response_code_sums": DAILY_RESPONSE_CODE_SUMS_SQL,
    "daily_calendar": DAILY_CALENDAR_SQL,
    "daily_mcc_watchlist": DAILY_MCC_WATCHLIST_SQL,
    "daily_merchant_watchlist": DAILY_MERCHANT_WATCHLIST_SQL,
    "label_delay": LABEL_DELAY_SQL,
    "delay_histogram": DELAY_HISTOGRAM_SQL,
    "label_curve": LABEL_CURVE_SQL,
    "label_curve_valid_only": LABEL_CURVE_VALID_ONLY_SQL,
    "label_curve_by_channel": LABEL_CURVE_BY_CHANNEL_SQL,
    "corrected_target": CORRECTED_TARGET_SQL,
    "corrected_target_step": CORRECTED_TARGET_STEP_SQL,
    "time_split": TIME_SPLIT_SQL,
    "oversample_peaks": OVERSAMPLE_PEAKS_SQL,
    "cv_folds": CV_FOLDS_SQL,
    "naive_forecast_metrics": NAIVE_FORECAST_METRICS_SQL,
    "test_horizon_rows": TEST_HORIZON_ROWS_SQL,
    "read_frames_stream": READ_FRAMES_STREAM_SQL,
    "flatten_detections": FLATTEN_DETECTIONS_SQL,
    "surfer_count_per_frame": SURFER_COUNT_PER_FRAME_SQL,
    "throttle_frames": THROTTLE_FRAMES_SQL,
    "throttle_frames_stream": THROTTLE_FRAMES_SQL,
    "crop_box": CROP_BOX_SQL,
    "kept_frame_files": KEPT_FRAME_FILES_SQL,
    "live_crowd_per_minute": LIVE_CROWD_PER_MINUTE_SQL,
}

_PAYMENT = "transaction_datetime, operation_amount, response_status_cde, authorisation_response_cde, fraud_acceptor_cde, merchant_name, mcc, pan_encrypted"

MERGED_CTE = f"""
both_extracts AS (
  SELECT {TXN_COLUMNS}, 0 AS is_recent FROM card_txn_hist UNION ALL SELECT {TXN_COLUMNS}, 1 FROM card_txn_recent
),
scored AS (SELECT * REPLACE (CASE WHEN isnan(fraud_sp) THEN NULL ELSE fraud_sp END AS fraud_sp) FROM both_extracts),
agreed AS (SELECT id FROM (SELECT DISTINCT id, {_PAYMENT} FROM scored) GROUP BY id HAVING COUNT(*) = 1),
merged AS (
  SELECT {TXN_COLUMNS} FROM scored SEMI JOIN agreed USING (id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY fraud_sp IS NOT NULL DESC, fraud_classification_datetime DESC NULLS LAST, is_recent DESC, fraud_sp DESC NULLS LAST) = 1
)
"""

MERGE_LABEL_UPDATES_SQL = f"WITH {MERGED_CTE} SELECT {TXN_COLUMNS} FROM merged"

AVOIDABLE_CARD_FRAUD_SQL = f"""WITH {MERGED_CTE},
fraud AS (SELECT *, CASE WHEN response_status_cde = 'ACCP' THEN operation_amount ELSE 0 END AS y FROM merged WHERE fraud_sp > 0),
card_log AS (SELECT * FROM card_status_hist UNION ALL SELECT * FROM card_status_recent),
cards AS (SELECT pan_encrypted, MIN(transaction_datetime) AS first_fraud_at, MIN(fraud_classification_datetime) AS known_at FROM fraud GROUP BY 1),
timed AS (
  SELECT *, (SELECT MIN(l.transaction_datetime) FROM card_log l
    WHERE l.pan_encrypted = cards.pan_encrypted AND l.new_card_status IN ('06', '09') AND l.transaction_datetime >= cards.first_fraud_at) AS cancelled_at
  FROM cards
)
SELECT pan_encrypted, first_fraud_at, known_at, cancelled_at,
  CAST(SUM(y) AS DECIMAL(28,2)) AS fraud_amount,
  CAST(SUM(CASE WHEN transaction_datetime > known_at THEN y ELSE 0 END) AS DECIMAL(28,2)) AS amount_after_known,
  CAST(SUM(CASE WHEN transaction_datetime > cancelled_at THEN y ELSE 0 END) AS DECIMAL(28,2)) AS amount_after_cancelled
FROM timed JOIN fraud USING (pan_encrypted) GROUP BY ALL"""

LABEL_CORRECTION_BACKTEST_SQL = """WITH points AS (SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS checkpoint),
pay AS (
  SELECT CAST(transaction_datetime AS DATE) AS day, CAST(fraud_classification_datetime AS DATE) AS known_day,
    fraud_sp > 0 AND NOT isnan(fraud_sp) AS fraud,
    CASE WHEN fraud_sp > 0 AND NOT isnan(fraud_sp) AND response_status_cde = 'ACCP' THEN operation_amount ELSE 0 END AS y,
    CAST(floor((epoch(date_trunc('second', fraud_classification_datetime)) - epoch(date_trunc('second', transaction_datetime))) / 86400.0) AS BIGINT) AS delay
  FROM card_txn_hist
),
seen AS (SELECT checkpoint, delay FROM points JOIN pay ON day < checkpoint AND known_day <= checkpoint WHERE fraud),
curve AS (
  SELECT c.checkpoint, c.delay, (SELECT COUNT(*) FROM seen s WHERE s.checkpoint = c.checkpoint AND s.delay <= c.delay) / (SELECT COUNT(*) FROM seen s WHERE s.checkpoint = c.checkpoint) AS share
  FROM (SELECT DISTINCT checkpoint, delay FROM seen WHERE delay >= 0) c
),
days AS (
  SELECT checkpoint, day, CAST(checkpoint - day AS INTEGER) AS age,
    CAST(SUM(CASE WHEN known_day <= checkpoint THEN y ELSE 0 END) AS DECIMAL(28,2)) AS known_amount, CAST(SUM(y) AS DECIMAL(28,2)) AS final_amount
  FROM points JOIN pay ON checkpoint - day BETWEEN 1 AND 30 GROUP BY 1, 2
),
factors AS (SELECT *, (SELECT MAX_BY(share, delay) FROM curve c WHERE c.checkpoint = days.checkpoint AND c.delay <= days.age) AS correction_factor FROM days)
SELECT checkpoint, day, age, known_amount, correction_factor, CAST(known_amount AS DOUBLE) / correction_factor AS estimated_amount, final_amount FROM factors"""

LABEL_DELAY_DISTRIBUTION_SQL = f"""WITH {BASE},
f AS (
  SELECT GREATEST(0, known_day - day) AS delay, DATE '2025-06-06' - 1 - day AS seen_up_to FROM t
  WHERE fraud_label = 1 AND day < DATE '2025-06-06' AND known_day < DATE '2025-06-06'
),
counts AS (
  SELECT d.delay, (SELECT COUNT(*) FROM f WHERE f.delay = d.delay) AS labelled, (SELECT COUNT(*) FROM f WHERE f.delay <= d.delay AND d.delay <= f.seen_up_to) AS at_risk
  FROM (SELECT DISTINCT delay FROM f) d
)
SELECT CAST(delay AS INTEGER) AS delay_days, labelled, at_risk,
  100.0 * COALESCE((SELECT PRODUCT(1 - e.labelled / e.at_risk) FROM counts e WHERE e.delay > c.delay), 1) AS pct_labelled
FROM counts c"""

LABEL_JOB_SQL: dict[str, str] = {
    "merge_label_updates": MERGE_LABEL_UPDATES_SQL,
    "avoidable_card_fraud": AVOIDABLE_CARD_FRAUD_SQL,
    "label_correction_backtest": LABEL_CORRECTION_BACKTEST_SQL,
    "label_delay_distribution": LABEL_DELAY_DISTRIBUTION_SQL,
}
