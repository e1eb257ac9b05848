"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views under
their own names. They restate the jobs' definitions row by row with plain SQL
windows and aggregates, so the tests can compare the distributed plans against
an independent formulation. Floating-point steps are written in the same order
as the jobs (doubles throughout) so that values agree to the last bit where the
arithmetic is the same.
"""

from __future__ import annotations

# A value with NaN read as NULL.
_CLEAN_APPS = """
apps AS (
  SELECT SK_ID_CURR, TARGET,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS raw_income,
         CAST(trunc(DAYS_BIRTH / -365.0) AS INTEGER) AS age,
         CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
         CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
         CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3
  FROM application_train
)"""

# Income value at 1-based position round(0.99 n) of the sorted non-null incomes.
_NEAREST_RANK_CAP = """
cap AS (
  SELECT v AS income_cap, n AS n_values FROM (
    SELECT raw_income AS v, row_number() OVER (ORDER BY raw_income) AS rn, count(*) OVER () AS n
    FROM apps WHERE raw_income IS NOT NULL) t
  WHERE rn = least(greatest(floor(CAST(0.99 AS DOUBLE) * n + 0.5), 1), n)
)"""

_EXACT_CAP = """
cap AS (
  SELECT quantile_cont(raw_income, 0.99) AS income_cap FROM apps WHERE raw_income IS NOT NULL
)"""

_LATE = """
late AS (
  SELECT SK_ID_CURR,
         CAST(sum(CASE WHEN (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END)
                           - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) > 30
                      THEN 1 ELSE 0 END) AS BIGINT) AS total_late_payments
  FROM installments_payments GROUP BY SK_ID_CURR
)"""

_SPEND = """
spend AS (
  SELECT SK_ID_CURR,
         avg(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS avg_spend_90d,
         count(*) AS recent_rows
  FROM credit_card_balance WHERE MONTHS_BALANCE >= -3 GROUP BY SK_ID_CURR
)"""

_GOLD_SELECT = """
gold AS (
  SELECT a.SK_ID_CURR AS client_id, a.TARGET AS target,
         CASE WHEN a.raw_income IS NULL THEN NULL ELSE least(a.raw_income, (SELECT income_cap FROM cap)) END
           AS income,
         a.age,
         coalesce((coalesce(e1, 0.0) + coalesce(e2, 0.0) + coalesce(e3, 0.0))
                  / nullif((CASE WHEN e1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN e2 IS NULL THEN 0 ELSE 1 END)
                           + (CASE WHEN e3 IS NULL THEN 0 ELSE 1 END), 0), 0.5) AS current_bureau_score,
         coalesce(l.total_late_payments, CAST(0 AS BIGINT)) AS total_late_payments,
         coalesce(s.avg_spend_90d, 0.0) AS avg_spend_90d
  FROM apps a LEFT JOIN late l ON a.SK_ID_CURR = l.SK_ID_CURR LEFT JOIN spend s ON a.SK_ID_CURR = s.SK_ID_CURR
)"""

GOLD_CTE = "WITH" + ",".join([_CLEAN_APPS, _NEAREST_RANK_CAP, _LATE, _SPEND, _GOLD_SELECT])
EXACT_GOLD_CTE = "WITH" + ",".join([_CLEAN_APPS, _EXACT_CAP, _LATE, _SPEND, _GOLD_SELECT])

GOLD_FEATURES = GOLD_CTE + """
SELECT client_id, target, income, age, current_bureau_score, total_late_payments, avg_spend_90d FROM gold
"""

LATE_PAYMENT_COUNT = "WITH" + _LATE + "\nSELECT SK_ID_CURR, total_late_payments FROM late"

RECENT_AVG_BALANCE = "WITH" + _SPEND + "\nSELECT SK_ID_CURR, avg_spend_90d, CAST(recent_rows AS BIGINT) AS recent_rows FROM spend"

APPROX_INCOME_CAP = "WITH" + ",".join([_CLEAN_APPS, _NEAREST_RANK_CAP]) + """
SELECT income_cap, CAST(n_values AS BIGINT) AS n_values FROM cap
"""

INCOME_QUANTILES = "WITH" + _CLEAN_APPS + """
SELECT CAST(0.5 AS DOUBLE) AS q, quantile_cont(raw_income, 0.5) AS value FROM apps WHERE raw_income IS NOT NULL
UNION ALL
SELECT CAST(0.9 AS DOUBLE), quantile_cont(raw_income, 0.9) FROM apps WHERE raw_income IS NOT NULL
UNION ALL
SELECT CAST(0.99 AS DOUBLE), quantile_cont(raw_income, 0.99) FROM apps WHERE raw_income IS NOT NULL
"""

DEFAULT_RATE = """
SELECT CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS defaults,
       avg(CAST(TARGET AS DOUBLE)) AS default_rate
FROM application_train
"""

CLASS_WEIGHT = """
SELECT CAST(count(*) FILTER (WHERE TARGET = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE TARGET = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE TARGET = 1), 0)
         AS scale_pos_weight
FROM application_train
"""

_PROFILE_LONG = """
long AS (
  SELECT 'income' AS feature, raw_income AS value FROM apps WHERE raw_income IS NOT NULL
  UNION ALL
  SELECT 'age', CAST(a.DAYS_BIRTH AS DOUBLE) / -365.0 FROM application_train a
  UNION ALL
  SELECT 'current_bureau_score',
         (coalesce(e1, 0.0) + coalesce(e2, 0.0) + coalesce(e3, 0.0))
         / ((CASE WHEN e1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN e2 IS NULL THEN 0 ELSE 1 END)
            + (CASE WHEN e3 IS NULL THEN 0 ELSE 1 END))
  FROM apps WHERE e1 IS NOT NULL OR e2 IS NOT NULL OR e3 IS NOT NULL
)"""

NUMERIC_PROFILE = "WITH" + ",".join([_CLEAN_APPS, _PROFILE_LONG]) + """
SELECT feature,
       CASE WHEN feature = 'age' THEN trunc(min(value)) ELSE min(value) END AS min_value,
       CASE WHEN feature = 'age' THEN trunc(quantile_cont(value, 0.5)) ELSE quantile_cont(value, 0.5) END
         AS median_value,
       CASE WHEN feature = 'age' THEN trunc(max(value)) ELSE max(value) END AS max_value
FROM long GROUP BY feature
"""

APPROX_NUMERIC_PROFILE = "WITH" + ",".join([_CLEAN_APPS, _PROFILE_LONG]) + """,
ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long
),
med AS (
  SELECT feature, value AS median FROM ranked
  WHERE rn = least(greatest(floor(CAST(0.5 AS DOUBLE) * n + 0.5), 1), n)
)
SELECT l.feature,
       CASE WHEN l.feature = 'age' THEN trunc(min(value)) ELSE min(value) END AS min_value,
       CASE WHEN l.feature = 'age' THEN trunc(any_value(m.median)) ELSE any_value(m.median) END AS median_value,
       CASE WHEN l.feature = 'age' THEN trunc(max(value)) ELSE max(value) END AS max_value
FROM long l JOIN med m ON l.feature = m.feature GROUP BY l.feature
"""

_APP_COLUMNS = [
    ("SK_ID_CURR", False), ("TARGET", False), ("NAME_CONTRACT_TYPE", False), ("CODE_GENDER", False),
    ("FULL_NAME", False), ("EMAIL", False), ("AMT_INCOME_TOTAL", True), ("AMT_CREDIT", True),
    ("AMT_ANNUITY", True), ("DAYS_BIRTH", False), ("DAYS_EMPLOYED", False), ("ORGANIZATION_TYPE", False),
    ("EXT_SOURCE_1", True), ("EXT_SOURCE_2", True), ("EXT_SOURCE_3", True),
]


def _missing(col: str, floating: bool) -> str:
    cond = f"{col} IS NULL OR isnan({col})" if floating else f"{col} IS NULL"
    return (f"SELECT '{col}' AS column_name, "
            f"floor((2000 * count(*) FILTER (WHERE {cond}) + count(*)) / (2.0 * count(*))) / 10.0 AS missing_pct "
            f"FROM application_train")


NULL_PROFILE = "\nUNION ALL\n".join(_missing(c, f) for c, f in _APP_COLUMNS)

LATENESS_PROFILE = """
WITH d AS (
  SELECT (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END)
         - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS delay
  FROM installments_payments
)
SELECT CAST(count(*) AS BIGINT) AS rows, min(delay) AS min_delay, quantile_cont(delay, 0.5) AS median_delay,
       max(delay) AS max_delay, CAST(count(*) FILTER (WHERE delay > 30) AS DOUBLE) / count(*) AS late_share
FROM d
"""

BALANCE_WINDOW_PROFILE = """
WITH c AS (
  SELECT MONTHS_BALANCE >= -3 AS inside, CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS balance
  FROM credit_card_balance
)
SELECT CAST(count(*) FILTER (WHERE inside) AS BIGINT) AS window_rows, CAST(count(*) AS BIGINT) AS total_rows,
       quantile_cont(balance, 0.5) FILTER (WHERE inside) AS median_balance,
       max(balance) FILTER (WHERE inside) AS max_balance
FROM c
"""

SCHEMA_PARITY = "SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS side WHERE false"

SILVER_APPLICATIONS = """
SELECT DISTINCT SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FULL_NAME, EMAIL,
       CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
       CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
       CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
       DAYS_BIRTH, DAYS_EMPLOYED, ORGANIZATION_TYPE,
       CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
       CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
       CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3
FROM application_train WHERE SK_ID_CURR IS NOT NULL
"""

PSEUDONYMIZE = """
SELECT SK_ID_CURR, TARGET,
       sha256('riskloom-pseudonym-salt' || FULL_NAME) AS name_hash,
       sha256('riskloom-pseudonym-salt' || EMAIL) AS email_hash
FROM application_train
"""

BRONZE_PREVIEW = """
SELECT SK_ID_CURR, TARGET, FULL_NAME, AMT_INCOME_TOTAL, DAYS_BIRTH FROM application_train
ORDER BY SK_ID_CURR LIMIT 5
"""

_BUREAU = """
bureau_f AS (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS bureau_credits,
         CAST(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BIGINT) AS active_credits,
         coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END), 0.0)
           AS total_debt,
         sum(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS amount
  FROM bureau GROUP BY SK_ID_CURR
)"""

BUREAU_FEATURES = "WITH" + _BUREAU + """
SELECT SK_ID_CURR, bureau_credits, active_credits, total_debt,
       CASE WHEN amount <> 0 THEN total_debt / amount END AS debt_ratio
FROM bureau_f
"""

_BUREAU_HISTORY = """
owners AS (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau),
linked AS (SELECT o.SK_ID_CURR, b.STATUS FROM bureau_balance b JOIN owners o ON b.SK_ID_BUREAU = o.SK_ID_BUREAU),
history AS (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS months_seen,
         CAST(count(*) FILTER (WHERE STATUS <> 'X') AS BIGINT) AS known_months,
         CASE WHEN count(*) FILTER (WHERE STATUS <> 'X') > 0
              THEN CAST(count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS DOUBLE)
                   / count(*) FILTER (WHERE STATUS <> 'X') END AS overdue_share,
         max(CASE WHEN STATUS IN ('0', '1', '2', '3', '4', '5') THEN CAST(STATUS AS INTEGER) END) AS worst_status
  FROM linked GROUP BY SK_ID_CURR
)"""

BUREAU_HISTORY_FEATURES = "WITH" + _BUREAU_HISTORY + """
SELECT SK_ID_CURR, months_seen, known_months, overdue_share, worst_status FROM history
"""

_PREVIOUS = """
previous_f AS (
  SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS previous_applications,
         CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) / count(*) AS approval_rate,
         avg(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS mean_amount,
         max(DAYS_DECISION) AS latest_decision_day
  FROM previous_application GROUP BY SK_ID_CURR
)"""

PREVIOUS_APPLICATION_FEATURES = "WITH" + _PREVIOUS + """
SELECT SK_ID_CURR, previous_applications, approval_rate, mean_amount, latest_decision_day FROM previous_f
"""

_POS = """
pos_f AS (
  SELECT SK_ID_CURR, CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS pos_loans,
         avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END)
           AS mean_instalments_left,
         CAST(count(*) FILTER (WHERE SK_DPD > 0) AS BIGINT) AS overdue_months
  FROM pos_cash_balance GROUP BY SK_ID_CURR
)"""

POS_CASH_FEATURES = "WITH" + _POS + """
SELECT SK_ID_CURR, pos_loans, mean_instalments_left, overdue_months FROM pos_f
"""

ENRICHED_GOLD_FEATURES = GOLD_CTE + "," + ",".join([_BUREAU, _BUREAU_HISTORY, _PREVIOUS, _POS]) + """
SELECT g.client_id, g.target, g.income, g.age, g.current_bureau_score, g.total_late_payments, g.avg_spend_90d,
       coalesce(b.bureau_credits, 0) AS bureau_credits, coalesce(b.active_credits, 0) AS active_credits,
       coalesce(b.total_debt, 0.0) AS total_debt,
       CASE WHEN b.amount <> 0 THEN b.total_debt / b.amount END AS debt_ratio,
       coalesce(h.months_seen, 0) AS months_seen, coalesce(h.known_months, 0) AS known_months,
       h.overdue_share, h.worst_status,
       coalesce(p.previous_applications, 0) AS previous_applications, p.approval_rate, p.mean_amount,
       p.latest_decision_day,
       coalesce(c.pos_loans, 0) AS pos_loans, c.mean_instalments_left,
       coalesce(c.overdue_months, 0) AS overdue_months
FROM gold g
LEFT JOIN bureau_f b ON g.client_id = b.SK_ID_CURR
LEFT JOIN history h ON g.client_id = h.SK_ID_CURR
LEFT JOIN previous_f p ON g.client_id = p.SK_ID_CURR
LEFT JOIN pos_f c ON g.client_id = c.SK_ID_CURR
"""

REQUEST_DEDUP = """
SELECT request_id, sent_at, received_at, channel, payload, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, channel, payload) AS rn,
         CAST(count(*) OVER (PARTITION BY request_id) AS BIGINT) AS deliveries
  FROM credit_requests) t
WHERE rn = 1
"""

LATEST_OUTCOMES = """
SELECT request_id, outcome_id, client_id, observed_at, defaulted, restatements FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY request_id) - 1 AS BIGINT) AS restatements
  FROM loan_outcomes) t
WHERE rn = 1
"""

# Exact 4-decimal rounding of a non-negative double x (Dekker's exact product), as the jobs do it.
_ROUND4 = """
CASE WHEN (p - f) > 0.5 OR ((p - f) = 0.5 AND (e > 0 OR (e = 0 AND f % 2 = 1))) THEN f + 1.0 ELSE f END / 10000.0
"""


def _rounded(source: str, x: str, keep: str) -> str:
    """Wrap ``source`` so that ``x`` is rounded to 4 decimals exactly into ``probability_of_default``."""
    return f"""
r0 AS (SELECT {keep}, {x} AS x FROM {source}),
r1 AS (SELECT *, x * 10000.0 AS p, x * 134217729.0 AS c FROM r0),
r2 AS (SELECT *, c - (c - x) AS hi FROM r1),
r3 AS (SELECT *, (hi * 10000.0 - p) + (x - hi) * 10000.0 AS e, CAST(floor(p) AS DOUBLE) AS f FROM r2),
rounded AS (SELECT {keep}, {_ROUND4} AS probability_of_default FROM r3)"""


_RISK = ("least(greatest(((1.0 - current_bureau_score) + CAST(least(total_late_payments, 10) AS DOUBLE) * 0.05)"
         " * 0.5, 0.0), 1.0)")

HEURISTIC_SCORE = GOLD_CTE + "," + _rounded("gold", _RISK, "client_id") + """
SELECT client_id, probability_of_default,
       CASE WHEN probability_of_default < 0.3 THEN 'APPROVED' ELSE 'REJECTED' END AS decision
FROM rounded
"""

BASELINE_SAMPLE = EXACT_GOLD_CTE + """
SELECT client_id, income, age, avg_spend_90d, total_late_payments, current_bureau_score FROM gold
WHERE CAST(('0x' || substr(md5(CAST(client_id AS VARCHAR) || ':42'), 1, 8)) AS UBIGINT)
      < CAST(0.1 AS DOUBLE) * 4294967296.0
"""

_SPLIT = """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY md5(CAST(client_id AS VARCHAR) || ':42'), client_id) AS rk,
         count(*) OVER (PARTITION BY target) AS class_rows
  FROM gold
),
split AS (
  SELECT *, CASE WHEN rk <= floor(class_rows * CAST(0.2 AS DOUBLE) + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM ranked
)"""

STRATIFIED_SPLIT = GOLD_CTE + _SPLIT + """
SELECT client_id, target, split FROM split
"""


def _separation(source: str) -> str:
    """AUC (ties half) and KS x 100 of column s against target over ``source``."""
    return f""",
scores AS (
  SELECT ((1.0 - current_bureau_score) + CAST(least(total_late_payments, 10) AS DOUBLE) * 0.05) * 0.5 AS s, target
  FROM {source}
),
per AS (
  SELECT s, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
  FROM scores GROUP BY s
),
cum AS (
  SELECT *, sum(pos) OVER (ORDER BY s) AS cpos, sum(neg) OVER (ORDER BY s) AS cneg,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM per
),
sep AS (
  SELECT CAST(coalesce(max(P), 0) AS BIGINT) AS positives, CAST(coalesce(max(N), 0) AS BIGINT) AS negatives,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN CAST(sum(pos * (2 * cneg - neg)) AS DOUBLE) / (max(P) * max(N) * 2.0) END AS auc,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN max(abs(CAST(cpos AS DOUBLE) / P - CAST(cneg AS DOUBLE) / N)) * 100.0 END AS ks
  FROM cum
)"""


ROC_AUC = GOLD_CTE + _separation("gold") + "\nSELECT positives, negatives, auc FROM sep"
KS_STATISTIC = GOLD_CTE + _separation("gold") + "\nSELECT ks FROM sep"
QUALITY_GATE = GOLD_CTE + _SPLIT + _separation("(SELECT * FROM split WHERE split = 'test')") + """
SELECT auc, ks, coalesce(auc >= 0.72, false) AS passed FROM sep
"""

SCORING_FEATURES = """
WITH train_apps AS (
  SELECT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS raw_income FROM application_train
),
cap AS (SELECT quantile_cont(raw_income, 0.99) AS income_cap FROM train_apps WHERE raw_income IS NOT NULL),
apps AS (
  SELECT SK_ID_CURR, NULL AS TARGET,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS raw_income,
         CAST(trunc(DAYS_BIRTH / -365.0) AS INTEGER) AS age,
         CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
         CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
         CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3
  FROM application_test
),""" + ",".join([_LATE, _SPEND, _GOLD_SELECT]) + """
SELECT client_id, income, age, current_bureau_score, total_late_payments, avg_spend_90d FROM gold
"""

REQUESTS_FROM_APPLICANTS = SCORING_FEATURES.replace(
    "\nSELECT client_id, income, age, current_bureau_score, total_late_payments, avg_spend_90d FROM gold\n",
    ",\nvalid AS (SELECT CAST(client_id AS VARCHAR) AS client_id, current_bureau_score, total_late_payments FROM gold"
    " WHERE income IS NOT NULL AND income > 0 AND avg_spend_90d >= 0 AND age >= 18),"
    + _rounded("valid", _RISK, "client_id")
    + """
SELECT client_id, probability_of_default,
       CASE WHEN probability_of_default < 0.3 THEN 'APPROVED' ELSE 'REJECTED' END AS decision
FROM rounded
""",
)

BRONZE_INGEST = """
SELECT 'bronze_application_train' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM application_train
UNION ALL SELECT 'bronze_application_test', count(*) FROM application_test
UNION ALL SELECT 'bronze_installments_payments', count(*) FROM installments_payments
UNION ALL SELECT 'bronze_credit_card_balance', count(*) FROM credit_card_balance
UNION ALL SELECT 'bronze_bureau', count(*) FROM bureau
"""

TABLE_OVERWRITE = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL, AMT_DRAWINGS_CURRENT,
       NAME_CONTRACT_STATUS, SK_DPD
FROM credit_card_balance
"""

FEATURE_STORE_EXPORT = GOLD_FEATURES


def _orphans(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT h.SK_ID_CURR) AS BIGINT) AS applicants,
       CAST(count(*) FILTER (WHERE k.SK_ID_CURR IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT h.SK_ID_CURR) FILTER (WHERE k.SK_ID_CURR IS NULL) AS BIGINT) AS orphan_applicants
FROM {table} h
LEFT JOIN (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) k
  ON h.SK_ID_CURR = k.SK_ID_CURR"""


HISTORY_ORPHANS = "\nUNION ALL\n".join(
    _orphans(t) for t in ["installments_payments", "credit_card_balance", "bureau", "previous_application",
                          "pos_cash_balance"]
)

def _missing_metric(col: str) -> str:
    return (f"SELECT 'missing_pct_{col}', floor((2000 * count(*) FILTER (WHERE {col} IS NULL OR isnan({col})) "
            f"+ count(*)) / (2.0 * count(*))) / 10.0 FROM application_train")


DATA_PROFILE = "WITH" + ",".join([_CLEAN_APPS, _PROFILE_LONG]) + """,
num AS (
  SELECT feature, min(value) AS mn, quantile_cont(value, 0.5) AS md, max(value) AS mx FROM long GROUP BY feature
),
d AS (
  SELECT (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END)
         - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS delay
  FROM installments_payments
),
c AS (
  SELECT MONTHS_BALANCE >= -3 AS inside, CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS balance
  FROM credit_card_balance
)
SELECT 'applications' AS metric, CAST(count(*) AS DOUBLE) AS value FROM application_train
UNION ALL SELECT 'default_rate', avg(CAST(TARGET AS DOUBLE)) FROM application_train
UNION ALL SELECT 'income_min', mn FROM num WHERE feature = 'income'
UNION ALL SELECT 'income_median', md FROM num WHERE feature = 'income'
UNION ALL SELECT 'income_max', mx FROM num WHERE feature = 'income'
UNION ALL SELECT 'age_min', trunc(mn) FROM num WHERE feature = 'age'
UNION ALL SELECT 'age_median', trunc(md) FROM num WHERE feature = 'age'
UNION ALL SELECT 'age_max', trunc(mx) FROM num WHERE feature = 'age'
UNION ALL """ + "\nUNION ALL ".join(_missing_metric(c) for c in
                                    ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_INCOME_TOTAL"]) + """
UNION ALL SELECT 'late_share', CAST(count(*) FILTER (WHERE delay > 30) AS DOUBLE) / count(*) FROM d
UNION ALL SELECT 'delay_min', min(delay) FROM d
UNION ALL SELECT 'delay_median', quantile_cont(delay, 0.5) FROM d
UNION ALL SELECT 'delay_max', max(delay) FROM d
UNION ALL SELECT 'card_rows', CAST(count(*) AS DOUBLE) FROM c
UNION ALL SELECT 'card_rows_recent', CAST(count(*) FILTER (WHERE inside) AS DOUBLE) FROM c
UNION ALL SELECT 'balance_recent_median', quantile_cont(balance, 0.5) FILTER (WHERE inside) FROM c
UNION ALL SELECT 'balance_recent_max', max(balance) FILTER (WHERE inside) FROM c
"""


# Query name -> reference SQL.
BY_QUERY: dict[str, str] = {
    "gold_features": GOLD_FEATURES,
    "late_payment_count": LATE_PAYMENT_COUNT,
    "recent_avg_balance": RECENT_AVG_BALANCE,
    "approx_income_cap": APPROX_INCOME_CAP,
    "income_quantiles": INCOME_QUANTILES,
    "default_rate": DEFAULT_RATE,
    "class_weight": CLASS_WEIGHT,
    "numeric_profile": NUMERIC_PROFILE,
    "approx_numeric_profile": APPROX_NUMERIC_PROFILE,
    "null_profile": NULL_PROFILE,
    "lateness_profile": LATENESS_PROFILE,
    "balance_window_profile": BALANCE_WINDOW_PROFILE,
    "schema_parity": SCHEMA_PARITY,
    "silver_applications": SILVER_APPLICATIONS,
    "pseudonymize": PSEUDONYMIZE,
    "bronze_preview": BRONZE_PREVIEW,
    "bureau_features": BUREAU_FEATURES,
    "bureau_history_features": BUREAU_HISTORY_FEATURES,
    "previous_application_features": PREVIOUS_APPLICATION_FEATURES,
    "pos_cash_features": POS_CASH_FEATURES,
    "enriched_gold_features": ENRICHED_GOLD_FEATURES,
    "request_dedup": REQUEST_DEDUP,
    "latest_outcomes": LATEST_OUTCOMES,
    "heuristic_score": HEURISTIC_SCORE,
    "baseline_sample": BASELINE_SAMPLE,
    "stratified_split": STRATIFIED_SPLIT,
    "roc_auc": ROC_AUC,
    "ks_statistic": KS_STATISTIC,
    "quality_gate": QUALITY_GATE,
    "scoring_features": SCORING_FEATURES,
    "requests_from_applicants": REQUESTS_FROM_APPLICANTS,
    "bronze_ingest": BRONZE_INGEST,
    "table_overwrite": TABLE_OVERWRITE,
    "feature_store_export": FEATURE_STORE_EXPORT,
    "history_orphans": HISTORY_ORPHANS,
    "data_profile": DATA_PROFILE,
}
