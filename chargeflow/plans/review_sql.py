"""DuckDB SQL stating what the reviews of past runs return over the delivered tables."""

from __future__ import annotations


def _c(expr: str) -> str:
    """Trim U+0000-U+0020 at both ends; blank becomes null."""
    return f"nullif(regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def _t(expr: str) -> str:
    """Trimmed sub-account type with RECR read as CHRG."""
    return f"CASE WHEN {_c(expr)} = 'RECR' THEN 'CHRG' ELSE {_c(expr)} END"


COMMITTED = """done AS (
  SELECT batch_code, attempt, watermark_low, metadata FROM batch_history WHERE state = 'COMPLETED'
  QUALIFY row_number() OVER (PARTITION BY batch_code ORDER BY attempt DESC) = 1)"""


def _committed(table: str) -> str:
    return f"(SELECT t.* FROM {table} t JOIN done d ON t.batch_code = d.batch_code AND t.batch_attempt = d.attempt)"


RUN_RECONCILIATION_SQL = f"""WITH {COMMITTED},
i AS (SELECT *, {_c('currency_cd')} AS currency FROM {_committed('billed_items')}),
l AS (SELECT * FROM {_committed('billed_lines')}),
per AS (
  SELECT batch_code, currency, count(*) AS items, sum(amount) AS amount,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.item_id = i.item_id AND l.batch_code = i.batch_code)) AS unlined
  FROM i GROUP BY ALL),
paid AS (
  SELECT i.batch_code, i.currency, sum(l.amount) AS line_amount
  FROM i JOIN l ON l.item_id = i.item_id AND l.batch_code = i.batch_code GROUP BY ALL),
r AS (
  SELECT d.batch_code, d.attempt, per.currency, coalesce(items, 0) AS items, coalesce(amount, 0) AS amount,
    coalesce(unlined, 0) AS unlined, coalesce(line_amount, 0) AS line_amount,
    TRY_CAST(json_extract_string(TRY_CAST(metadata AS JSON), '$.items') AS BIGINT) AS recorded_items
  FROM done d LEFT JOIN per ON per.batch_code = d.batch_code
  LEFT JOIN paid ON paid.batch_code = per.batch_code AND paid.currency IS NOT DISTINCT FROM per.currency),
t AS (
  SELECT batch_code, sum(items)::BIGINT AS run_items, bool_and(unlined = 0 AND amount = line_amount) AS fine
  FROM r GROUP BY ALL)
SELECT r.batch_code, attempt, currency, items, amount::DECIMAL(38,18) AS amount, unlined,
  line_amount::DECIMAL(38,18) AS line_amount, run_items, recorded_items,
  coalesce(fine AND run_items = recorded_items, false) AS complete
FROM r JOIN t ON t.batch_code = r.batch_code"""

ERROR_BACKLOG_SQL = f"""WITH {COMMITTED},
e AS (SELECT 'one_off' AS kind, batch_code, batch_attempt, code, first_failure_at, retry_count FROM charge_errors
  UNION ALL SELECT 'recurring', batch_code, batch_attempt, code, first_failure_at, retry_count FROM recurring_errors)
SELECT e.batch_code, kind, code, (watermark_low::DATE - first_failure_at)::INT AS age_days, count(*) AS errors
FROM e JOIN done d ON e.batch_code = d.batch_code AND e.batch_attempt = d.attempt
WHERE retry_count <= 10 GROUP BY ALL"""

CHARGE_OUTCOMES_SQL = f"""WITH {COMMITTED},
c AS (SELECT DISTINCT {_c('txn_header_id')} AS txn_id, {_t('sa_type_cd')} AS sub_account_type FROM charge_staging
  WHERE {_c('bo_status_cd')} = 'UPLD' AND {_c('recr_idfr')} IS NULL),
i AS (SELECT {_c('txn_header_id')} AS txn_id, {_t('sub_acct_type')} AS sub_account_type, count(*) AS items
  FROM {_committed('billed_items')} WHERE source_type IS DISTINCT FROM 'REC_CHG' GROUP BY ALL),
e AS (SELECT {_c('txn_header_id')} AS txn_id, {_t('sa_type_cd')} AS sub_account_type, count(*) AS errors,
    min(first_failure_at) AS first_failure, bool_or(retry_count = 999) AS ignored, bool_or(retry_count > 10) AS spent
  FROM {_committed('charge_errors')} GROUP BY ALL)
SELECT c.txn_id, c.sub_account_type, coalesce(items, 0) AS items, coalesce(errors, 0) AS errors, first_failure,
  CASE WHEN items > 0 THEN 'BILLED' WHEN ignored THEN 'IGNORED' WHEN spent THEN 'EXHAUSTED'
    WHEN errors > 0 THEN 'RETRYING' ELSE 'UNPROCESSED' END AS outcome
FROM c LEFT JOIN i ON i.txn_id = c.txn_id AND i.sub_account_type = c.sub_account_type
LEFT JOIN e ON e.txn_id = c.txn_id AND e.sub_account_type = c.sub_account_type"""

UNBILLED_PERIODS_SQL = f"""WITH {COMMITTED},
p AS (SELECT DISTINCT {_c('subscription_id')} AS subscription_id, {_c('source_id')} AS source_id,
    {_c('bill_period_cd')} AS frequency, win_end_dt AS cutoff, {_c('currency_cd')} AS currency, price, svc_qty AS quantity
  FROM recurring_charges JOIN bill_calendar ON {_c('bill_cyc_cd')} = {_c('bill_period_cd')}
  WHERE {_c('status')} = 'ACTIVE' AND win_end_dt BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-06-30'
    AND win_end_dt >= date_trunc('day', cre_dttm) AND win_end_dt >= date_trunc('day', start_dt) AND win_end_dt <= end_dt),
i AS (SELECT DISTINCT {_c('source_id')} AS source_id, cutoff_dt FROM {_committed('billed_items')}
  WHERE source_type = 'REC_CHG'),
e AS (SELECT {_c('source_id')} AS source_id, cutoff_dt, count(*) AS n FROM {_committed('recurring_errors')} GROUP BY ALL)
SELECT p.*, coalesce(n, 0) AS failures, CASE WHEN n > 0 THEN 'FAILED' ELSE 'MISSED' END AS state
FROM p LEFT JOIN e ON e.source_id = p.source_id AND e.cutoff_dt = p.cutoff
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.source_id = p.source_id AND i.cutoff_dt = p.cutoff)"""

DUPLICATE_BILLING_SQL = f"""WITH {COMMITTED},
i AS (SELECT * FROM {_committed('billed_items')}),
k AS (
  SELECT 'recurring' AS kind, NULL::VARCHAR AS txn_id, NULL::VARCHAR AS sub_account_type, {_c('source_id')} AS source_id,
    cutoff_dt AS cutoff, batch_code, {_c('item_id')} AS item_id
  FROM i WHERE {_c('source_type')} = 'REC_CHG' AND {_c('source_id')} IS NOT NULL AND cutoff_dt IS NOT NULL
  UNION ALL
  SELECT 'one_off', {_c('txn_header_id')}, {_c('sub_acct_type')}, NULL, NULL, batch_code, {_c('item_id')}
  FROM i WHERE {_c('source_type')} IS DISTINCT FROM 'REC_CHG' AND {_c('txn_header_id')} IS NOT NULL)
SELECT kind, txn_id, sub_account_type, source_id, cutoff, count(DISTINCT batch_code) AS runs,
  list(item_id ORDER BY item_id) AS item_ids
FROM k GROUP BY ALL HAVING count(DISTINCT batch_code) > 1"""
