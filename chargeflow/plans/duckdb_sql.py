"""DuckDB SQL stating what the engine's queries return for ``SAMPLE_RUN``.

Each constant is a complete statement over the delivered tables, registered as views
under their names. They are written independently of the Spark code, as common table
expressions that mirror the run's steps, so the test suite can compare both.
"""

from __future__ import annotations

from chargeflow.context import CATCH_UP_RUN, SAMPLE_RUN


def _c(expr: str) -> str:
    """Trim U+0000-U+0020 at both ends; blank becomes null."""
    return f"nullif(regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def _ts(value) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def _t(expr: str) -> str:
    """Trimmed sub-account type with RECR read as CHRG."""
    return f"CASE WHEN {_c(expr)} = 'RECR' THEN 'CHRG' ELSE {_c(expr)} END"


R = SAMPLE_RUN
LOW, HIGH, D, STARTED, AS_OF = _ts(R.low), _ts(R.high), _ts(R.logical_date), _ts(R.started_at), _ts(R.as_of)
DDATE = f"DATE '{R.logical_date:%Y-%m-%d}'"
BATCH, ATTEMPT, MAX_ATTEMPTS = f"'{R.batch_code}'", R.attempt, R.max_attempts

CHARGE_COLS = (
    "txn_id, sub_account_type, status, ingested_at, party_id, division, currency, product_id, quantity, price, "
    "recurring_id, recurring_rate, frequency, cancel_flag, valid_from, valid_to, adhoc_flag, fast_payment_flag, "
    "individual_flag, release_reserve_flag, release_waf_flag, case_id, narrative, event_id, source_type, "
    "source_id, debt_date, retry_count, first_failure"
)
OCC_COLS = (
    "subscription_id, txn_id, source_id, product_id, lcp, division, party_id, sub_account_type, frequency, "
    "currency, price, quantity, valid_from, valid_to, status, cutoff, retry_count, first_failure"
)
SUB_COLS = (
    "subscription_id, txn_id, source_id, product_id, lcp, division, party_id, sub_account_type, frequency, "
    "currency, price, quantity, valid_from, valid_to, status, created_at, updated_at, batch_code, attempt"
)
ITEM_COLS = (
    "txn_id, party_id, lcp, division, sub_account_type, account_id, sub_account_id, currency, status, "
    "product_id, product_class, quantity, amount, adhoc_flag, fast_payment_flag, individual_flag, "
    "release_reserve_flag, release_waf_flag, narrative, case_id, case_flag, debt_date, source_type, source_id, "
    "event_id, frequency, cutoff, accrued_at, hash_string"
)


def _normalized(type_expr) -> str:
    return f"""SELECT {_c('txn_header_id')} AS txn_id, {type_expr} AS sub_account_type,
  {_c('bo_status_cd')} AS status, ilm_dt AS ingested_at, {_c('per_id_nbr')} AS party_id,
  {_c('cis_division')} AS division, {_c('currency_cd')} AS currency, {_c('priceitem_cd')} AS product_id,
  svc_qty AS quantity, charge_amt AS price, {_c('recr_idfr')} AS recurring_id, recr_rate AS recurring_rate,
  {_c('bill_period_cd')} AS frequency, {_c('can_flg')} AS cancel_flag, start_dt AS valid_from, end_dt AS valid_to,
  {_c('adhoc_sw')} AS adhoc_flag, {_c('fast_pay_val')} AS fast_payment_flag, {_c('is_ind_flg')} AS individual_flag,
  {_c('rel_reserve_flg')} AS release_reserve_flag, {_c('rel_waf_flg')} AS release_waf_flag,
  {_c('case_identifier')} AS case_id, pay_narrative AS narrative, {_c('event_id')} AS event_id,
  {_c('source_type')} AS source_type, {_c('source_id')} AS source_id, debt_dt AS debt_date,
  CAST(0 AS INTEGER) AS retry_count, CAST(NULL AS DATE) AS first_failure
FROM charge_staging"""


def _subs_from(table: str) -> str:
    return f"""SELECT {_c('subscription_id')} AS subscription_id, {_c('txn_header_id')} AS txn_id,
  {_c('source_id')} AS source_id, {_c('priceitem_cd')} AS product_id, {_c('lcp')} AS lcp,
  {_c('cis_division')} AS division, {_c('per_id_nbr')} AS party_id, {_c('sa_type_cd')} AS sub_account_type,
  {_c('bill_period_cd')} AS frequency, {_c('currency_cd')} AS currency, price, svc_qty AS quantity,
  start_dt AS valid_from, end_dt AS valid_to, {_c('status')} AS status"""


def _membership(col: str, code_set: str) -> str:
    return f"coalesce({col} IN (SELECT code FROM codes WHERE code_set = '{code_set}'), false)"


def _err(code: str, message: str) -> str:
    return f"{{'code': '{code}', 'message': {message}}}"


def _invalid(code: str, text: str, col: str) -> str:
    return _err(code, f"'{text} ''' || coalesce({col}, 'null') || ''''")


def _errors(*rules: tuple[str, str]) -> str:
    entries = ", ".join(f"CASE WHEN {cond} THEN {entry} END" for cond, entry in rules)
    return f"list_filter([{entries}], lambda x: x IS NOT NULL)"


ACCOUNT_NOT_FOUND = _err("ACCOUNT_NOT_FOUND", "'Could not determine account'")

ONE_OFF_RULES = _errors(
    (f"NOT {_membership('product_id', 'PRICEITEM')}",
     _invalid("INVALID_PRODUCT_IDENTIFIER", "invalid productIdentifier", "product_id")),
    (f"NOT {_membership('sub_account_type', 'SA_TYPE')}",
     _invalid("INVALID_SUBACCOUNT_TYPE", "invalid subAccountType", "sub_account_type")),
    (f"NOT {_membership('currency', 'CURRENCY')}", _invalid("INVALID_CURRENCY", "invalid currency", "currency")),
    ("price IS NULL", _err("NULL", "'Unexpected null field `PRICE`'")),
    ("lcp IS NULL", _err("NULL", "'Unexpected null field `LEGALCOUNTERPARTY`'")),
)

CTES: dict[str, str] = {
    "normalized": _normalized(_t("sa_type_cd")),
    "new_charges": f"SELECT * FROM normalized WHERE ingested_at > {LOW} AND ingested_at <= {HIGH} AND status = 'UPLD'",
    "committed": "SELECT batch_code, max(attempt) AS attempt FROM batch_history WHERE state = 'COMPLETED' GROUP BY batch_code",
    "retry_errors": f"""SELECT {_c('txn_header_id')} AS txn, {_t('sa_type_cd')} AS typ, retry_count, first_failure_at
FROM charge_errors e WHERE EXISTS (SELECT 1 FROM committed c WHERE c.batch_code = e.batch_code AND c.attempt = e.batch_attempt)
  AND ilm_dt > {LOW} AND ilm_dt <= {HIGH} AND retry_count <= {MAX_ATTEMPTS} AND retry_count <> 999""",
    "retry_charges": f"""SELECT n.* EXCLUDE (retry_count, first_failure), r.retry_count, r.first_failure_at AS first_failure
FROM normalized n JOIN retry_errors r ON n.txn_id = r.txn AND n.sub_account_type = r.typ""",
    "pending": f"SELECT {CHARGE_COLS} FROM new_charges UNION ALL SELECT {CHARGE_COLS} FROM retry_charges",
    "with_lcp": f"""SELECT p.*, {_c('d.char_val')} AS lcp FROM pending p
LEFT JOIN division_attrs d ON {_c('d.cis_division')} = p.division AND {_c('d.char_type_cd')} = 'BOLE'""",
    "accounts": f"""SELECT DISTINCT {_c('a.party_id')} AS party_id, right({_c('a.lcp')}, 5) AS division,
  {_c('a.currency_cd')} AS currency, {_c('s.sub_acct_type')} AS sub_account_type, {_c('a.bill_cyc_id')} AS bill_cycle,
  {_c('a.acct_id')} AS account_id, {_c('s.sub_acct_id')} AS sub_account_id
FROM acct a JOIN sub_acct s ON {_c('a.acct_id')} = {_c('s.acct_id')}
WHERE s.valid_to IS NULL OR s.valid_to > {AS_OF}""",
    "codes": f"SELECT DISTINCT code_set, {_c('code')} AS code, decimal_positions FROM code_values WHERE {_c('code')} IS NOT NULL",
    "places": """SELECT code AS place_currency, least(min(decimal_positions), 2) AS places FROM codes
WHERE code_set = 'CURRENCY' GROUP BY code""",
    "classes": f"""SELECT {_c('priceitem_cd')} AS product, max({_c('char_val')}) AS class FROM product_attrs
WHERE {_c('char_type_cd')} = 'CLASS' AND {_c('priceitem_cd')} IS NOT NULL GROUP BY 1""",
    "one_off_resolved": """SELECT w.*, a.account_id, a.sub_account_id FROM with_lcp w
LEFT JOIN accounts a ON w.party_id = a.party_id AND w.currency = a.currency
  AND w.sub_account_type = a.sub_account_type AND w.division = a.division
WHERE w.recurring_id IS NULL""",
    "one_off_field_checked": f"SELECT *, {ONE_OFF_RULES} AS field_errors FROM one_off_resolved",
    "one_off_validated": f"""SELECT * EXCLUDE (field_errors),
  CASE WHEN len(field_errors) > 0 THEN field_errors
       WHEN account_id IS NULL OR sub_account_id IS NULL THEN [{ACCOUNT_NOT_FOUND}]
       ELSE field_errors END AS errors,
  CASE WHEN len(field_errors) > 0 THEN 'ignored'
       WHEN account_id IS NULL OR sub_account_id IS NULL THEN 'retryable' ELSE 'ok' END AS outcome
FROM one_off_field_checked""",
    "one_off_ok": f"""SELECT *, price * quantity AS exact_amount,
  coalesce(CASE WHEN txn_id IS NULL THEN 'txn_id' END, CASE WHEN party_id IS NULL THEN 'party_id' END,
    CASE WHEN lcp IS NULL THEN 'lcp' END, CASE WHEN division IS NULL THEN 'division' END,
    CASE WHEN sub_account_type IS NULL THEN 'sub_account_type' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN sub_account_id IS NULL THEN 'sub_account_id' END,
    CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN price IS NULL THEN 'price' END, CASE WHEN quantity IS NULL THEN 'quantity' END) AS missing
FROM one_off_validated WHERE outcome = 'ok'""",
    "one_off_priced": """SELECT o.*, CASE WHEN coalesce(p.places, 2) = 0 THEN CAST(round(o.exact_amount, 0) AS DECIMAL(22,2))
    WHEN coalesce(p.places, 2) = 1 THEN CAST(round(o.exact_amount, 1) AS DECIMAL(22,2))
    ELSE CAST(round(o.exact_amount, 2) AS DECIMAL(22,2)) END AS amount,
  coalesce(c.class, 'NONE') AS product_class
FROM one_off_ok o LEFT JOIN places p ON o.currency = p.place_currency LEFT JOIN classes c ON o.product_id = c.product""",
    "one_off_items_all": f"""SELECT txn_id, party_id, lcp, division, sub_account_type, account_id, sub_account_id, currency,
  'ACTIVE' AS status, product_id, product_class, quantity, amount, adhoc_flag, fast_payment_flag, individual_flag,
  release_reserve_flag, release_waf_flag, narrative, case_id, case_flag, debt_date,
  CASE WHEN event_id IS NOT NULL THEN 'EVENT' ELSE source_type END AS source_type,
  CASE WHEN event_id IS NOT NULL THEN event_id ELSE source_id END AS source_id, event_id,
  CAST(NULL AS VARCHAR) AS frequency, CAST(NULL AS TIMESTAMP) AS cutoff, {D} AS accrued_at,
  CASE WHEN coalesce(adhoc_flag, narrative, release_reserve_flag, release_waf_flag, fast_payment_flag, case_flag) IS NULL
       THEN NULL ELSE concat_ws('', adhoc_flag, narrative, release_reserve_flag, release_waf_flag, fast_payment_flag, case_flag)
  END AS hash_string, missing, exact_amount
FROM (SELECT *, CASE WHEN upper({_c('release_reserve_flag')}) = 'Y' OR upper({_c('release_waf_flag')}) = 'Y'
    THEN coalesce(case_id, 'N') ELSE 'N' END AS case_flag FROM one_off_priced)""",
    # -- subscriptions -----------------------------------------------------------
    "subs": _subs_from("recurring_charges") + """, cre_dttm AS created_at, upd_dttm AS updated_at,
  batch_code, batch_attempt AS attempt FROM recurring_charges""",
    "current_cutoffs": f"""WITH run AS (
  SELECT c.batch_code, c.attempt, coalesce(s.created_at, c.created_at) AS started_at FROM
    (SELECT * FROM batch_history WHERE state = 'COMPLETED' ORDER BY created_at DESC, batch_code DESC, attempt DESC LIMIT 1) c
    LEFT JOIN (SELECT batch_code, attempt, max(created_at) AS created_at FROM batch_history WHERE state = 'STARTED'
               GROUP BY ALL) s ON c.batch_code = s.batch_code AND c.attempt = s.attempt)
SELECT {_c('source_id')} AS source_id, {_c('bill_period_cd')} AS frequency, cutoff_dt AS cutoff
FROM recurring_cutoffs r JOIN run ON r.batch_code = run.batch_code AND r.batch_attempt = run.attempt
  AND r.ilm_dt = run.started_at""",
    "windows": f"SELECT DISTINCT {_c('bill_cyc_cd')} AS frequency, win_end_dt AS cutoff FROM bill_calendar",
    "last_cutoffs": "SELECT source_id, max(cutoff) AS last_cutoff FROM current_cutoffs WHERE source_id IS NOT NULL GROUP BY 1",
    "retry_occurrences": _subs_from("recurring_errors") + f""", cutoff_dt AS cutoff, retry_count,
  first_failure_at AS first_failure FROM recurring_errors e
WHERE EXISTS (SELECT 1 FROM committed c WHERE c.batch_code = e.batch_code AND c.attempt = e.batch_attempt)
  AND ilm_dt > {LOW} AND ilm_dt <= {HIGH} AND retry_count <= {MAX_ATTEMPTS} AND retry_count <> 999""",
}


def _due(subs: str, d: str) -> str:
    return f"""SELECT s.subscription_id, s.txn_id, s.source_id, s.product_id, s.lcp, s.division, s.party_id,
  s.sub_account_type, s.frequency, s.currency, s.price, s.quantity, s.valid_from, s.valid_to, s.status, w.cutoff,
  CAST(0 AS INTEGER) AS retry_count, CAST(NULL AS DATE) AS first_failure
FROM {subs} s JOIN windows w ON s.frequency = w.frequency
LEFT JOIN last_cutoffs l ON s.source_id = l.source_id
WHERE s.status = 'ACTIVE' AND w.cutoff <= {d} AND CAST(CAST(s.valid_from AS DATE) AS TIMESTAMP) <= {d}
  AND s.valid_to >= {d}
  AND ((l.last_cutoff IS NOT NULL AND w.cutoff > CAST(CAST(l.last_cutoff AS DATE) AS TIMESTAMP))
    OR (l.last_cutoff IS NULL AND w.cutoff >= greatest(CAST(CAST(s.created_at AS DATE) AS TIMESTAMP),
                                                       CAST(CAST(s.valid_from AS DATE) AS TIMESTAMP))))"""


MESSAGE_RULES = _errors(
    (f"NOT {_membership('product_id', 'PRICEITEM')}",
     _invalid("INVALID_PRODUCT_IDENTIFIER", "invalid productIdentifier", "product_id")),
    (f"NOT {_membership('sub_account_type', 'SA_TYPE')}",
     _invalid("INVALID_SUBACCOUNT_TYPE", "invalid subAccountType", "sub_account_type")),
    (f"NOT {_membership('currency', 'CURRENCY')}", _invalid("INVALID_CURRENCY", "invalid currency", "currency")),
    (f"NOT {_membership('frequency', 'BILL_PERIOD')}",
     _invalid("INVALID_FREQUENCY_IDENTIFIER", "invalid frequencyIdentifier", "frequency")),
    ("recurring_rate IS NULL", _err("NULL", "'Unexpected null field `PRICE`'")),
    ("recurring_id IS NULL", _err("NULL", "'Unexpected null field `SOURCEID`'")),
    ("lcp IS NULL", _err("NULL", "'Unexpected null field `LEGALCOUNTERPARTY`'")),
)
OPEN_END = """CASE WHEN month(valid_to) = 1 AND day(valid_to) = 1 AND hour(valid_to) = 0 AND minute(valid_to) = 0
  AND second(valid_to) = 0 AND year(valid_to) % 100 = 0 AND year(valid_to) >= 2000
  THEN TIMESTAMP '2100-01-01 00:00:00' ELSE valid_to END"""
CTES["messages_validated"] = f"""SELECT *, {MESSAGE_RULES} AS errors FROM with_lcp WHERE recurring_id IS NOT NULL"""
CTES["message_payloads"] = f"""SELECT CAST(NULL AS VARCHAR) AS subscription_id, txn_id, recurring_id AS source_id, product_id, lcp,
  division, party_id, 'CHRG' AS sub_account_type, frequency, currency, recurring_rate AS price, quantity, valid_from,
  vt AS valid_to,
  CASE WHEN coalesce(valid_from > vt, false) OR coalesce(upper({_c('cancel_flag')}) = 'Y', false)
       THEN 'INACTIVE' ELSE 'ACTIVE' END AS status,
  {STARTED} AS created_at, {STARTED} AS updated_at, {BATCH} AS batch_code, {ATTEMPT} AS attempt,
  CASE WHEN len(errors) > 0 THEN 'ignored' ELSE 'ok' END AS outcome, errors, first_failure,
  CASE WHEN len(errors) = 0 THEN coalesce(CASE WHEN txn_id IS NULL THEN 'txn_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN lcp IS NULL THEN 'lcp' END,
    CASE WHEN division IS NULL THEN 'division' END, CASE WHEN party_id IS NULL THEN 'party_id' END,
    CASE WHEN recurring_id IS NULL THEN 'source_id' END, CASE WHEN valid_from IS NULL THEN 'valid_from' END,
    CASE WHEN vt IS NULL THEN 'valid_to' END) END AS missing
FROM (SELECT *, {OPEN_END} AS vt FROM messages_validated)"""
CTES["audited"] = f"SELECT {SUB_COLS} FROM message_payloads WHERE outcome = 'ok'"
CTES["latest"] = f"""SELECT source_id, m.txn_id, m.subscription_id, m.product_id, m.lcp, m.division, m.party_id,
  m.sub_account_type, m.frequency, m.currency, m.price, m.quantity, m.valid_from, m.valid_to, m.status, m.created_at,
  m.updated_at, m.batch_code, m.attempt
FROM (SELECT source_id, max({{'txn_id': txn_id, 'subscription_id': subscription_id, 'product_id': product_id,
  'lcp': lcp, 'division': division, 'party_id': party_id, 'sub_account_type': sub_account_type,
  'frequency': frequency, 'currency': currency, 'price': price, 'quantity': quantity, 'valid_from': valid_from,
  'valid_to': valid_to, 'status': status, 'created_at': created_at, 'updated_at': updated_at,
  'batch_code': batch_code, 'attempt': attempt}}) AS m FROM audited GROUP BY source_id)"""
_UUID = "sha256(concat_ws('|', {b}, '{a}', l.source_id))".format(b=BATCH, a=ATTEMPT)
CTES["merged"] = f"""SELECT s.subscription_id,
  CASE WHEN l.source_id IS NULL THEN s.txn_id ELSE l.txn_id END AS txn_id, s.source_id, s.product_id, s.lcp,
  s.division, s.party_id, s.sub_account_type, s.frequency, s.currency,
  CASE WHEN l.source_id IS NULL THEN s.price ELSE l.price END AS price,
  CASE WHEN l.source_id IS NULL THEN s.quantity ELSE l.quantity END AS quantity,
  CASE WHEN l.source_id IS NULL THEN s.valid_from ELSE l.valid_from END AS valid_from,
  CASE WHEN l.source_id IS NULL THEN s.valid_to ELSE l.valid_to END AS valid_to,
  CASE WHEN l.source_id IS NULL THEN s.status ELSE l.status END AS status, s.created_at,
  CASE WHEN l.source_id IS NULL THEN s.updated_at ELSE {STARTED} END AS updated_at, s.batch_code, s.attempt
FROM subs s LEFT JOIN latest l ON s.source_id = l.source_id
UNION ALL
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4) || '-' || substr(d, 17, 4) || '-'
  || substr(d, 21, 12), txn_id, source_id, product_id, lcp, division, party_id, sub_account_type, frequency, currency,
  price, quantity, valid_from, valid_to, status, {STARTED}, {STARTED}, {BATCH}, {ATTEMPT}
FROM (SELECT l.*, {_UUID} AS d FROM latest l WHERE NOT EXISTS (SELECT 1 FROM subs s WHERE s.source_id = l.source_id))"""


def _occurrence_chain(subs: str, sfx: str, d: str) -> None:
    """The occurrence steps over subscription source ``subs``, as CTEs suffixed ``sfx``."""
    CTES[f"due{sfx}"] = _due(subs, d)
    CTES[f"pending_occurrences{sfx}"] = (
        f"SELECT {OCC_COLS} FROM due{sfx} UNION ALL SELECT {OCC_COLS} FROM retry_occurrences")
    CTES[f"occurrences_resolved{sfx}"] = f"""SELECT o.*, a.account_id, a.sub_account_id FROM pending_occurrences{sfx} o
LEFT JOIN accounts a ON o.party_id = a.party_id AND o.currency = a.currency
  AND o.sub_account_type = a.sub_account_type AND o.division = a.division"""
    CTES[f"occurrences_validated{sfx}"] = "SELECT *, " + _errors(
        ("account_id IS NULL OR sub_account_id IS NULL", ACCOUNT_NOT_FOUND),
        ("source_id IS NULL", _err("NULL", "'Unexpected null field `SOURCEID`'")),
    ) + f" AS errors FROM occurrences_resolved{sfx}"
    CTES[f"occurrences_ok{sfx}"] = f"""SELECT *, price * quantity AS exact_amount,
  coalesce(CASE WHEN txn_id IS NULL THEN 'txn_id' END, CASE WHEN party_id IS NULL THEN 'party_id' END,
    CASE WHEN lcp IS NULL THEN 'lcp' END, CASE WHEN division IS NULL THEN 'division' END,
    CASE WHEN sub_account_type IS NULL THEN 'sub_account_type' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END, CASE WHEN sub_account_id IS NULL THEN 'sub_account_id' END,
    CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN status IS NULL THEN 'status' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN price IS NULL THEN 'price' END, CASE WHEN quantity IS NULL THEN 'quantity' END) AS missing
FROM occurrences_validated{sfx} WHERE len(errors) = 0"""
    CTES[f"recurring_items_all{sfx}"] = f"""SELECT txn_id, party_id, lcp, division, sub_account_type, account_id,
  sub_account_id, currency, status, product_id, coalesce(c.class, 'NONE') AS product_class, quantity,
  CASE WHEN coalesce(p.places, 2) = 0 THEN CAST(round(o.exact_amount, 0) AS DECIMAL(22,2))
    WHEN coalesce(p.places, 2) = 1 THEN CAST(round(o.exact_amount, 1) AS DECIMAL(22,2))
    ELSE CAST(round(o.exact_amount, 2) AS DECIMAL(22,2)) END AS amount,
  'N' AS adhoc_flag, 'N' AS fast_payment_flag, 'N' AS individual_flag, 'N' AS release_reserve_flag,
  'N' AS release_waf_flag, 'N' AS narrative, CAST(NULL AS VARCHAR) AS case_id, 'N' AS case_flag,
  CAST(NULL AS TIMESTAMP) AS debt_date, 'REC_CHG' AS source_type, source_id, CAST(NULL AS VARCHAR) AS event_id,
  frequency, cutoff, cutoff AS accrued_at, '###' AS hash_string, missing, o.price AS unit_price
FROM occurrences_ok{sfx} o LEFT JOIN places p ON o.currency = p.place_currency
LEFT JOIN classes c ON o.product_id = c.product"""


CTES["catch_up_due"] = _due("subs", _ts(CATCH_UP_RUN.logical_date))
_occurrence_chain("subs", "", D)
_occurrence_chain("merged", "_m", D)



def _sql(final: str, *needs: str) -> str:
    """A statement defining the needed CTEs (and what they depend on) before ``final``; those defined first come first."""
    wanted = set()

    def add(name: str) -> None:
        if name in wanted:
            return
        wanted.add(name)
        for other in CTES:
            if other != name and other in CTES[name] and _mentions(CTES[name], other):
                add(other)

    for n in needs:
        add(n)
    ctes = ",\n".join(f"{n} AS (\n{CTES[n]}\n)" for n in CTES if n in wanted)
    return f"WITH {ctes}\n{final}"


def _mentions(sql: str, name: str) -> bool:
    import re
    return re.search(rf"(FROM|JOIN)\s+{name}\b", sql) is not None


NORMALIZED_CHARGES_SQL = _sql("SELECT * FROM normalized", "normalized")
NEW_CHARGES_SQL = _sql("SELECT * FROM new_charges", "new_charges")
RETRY_CHARGES_SQL = _sql(f"SELECT {CHARGE_COLS} FROM retry_charges", "retry_charges")
PENDING_CHARGES_SQL = _sql("SELECT * FROM pending", "pending")
SPLIT_CHARGES_SQL = _sql(
    "SELECT *, CASE WHEN recurring_id IS NOT NULL THEN 'message' ELSE 'one_off' END AS kind FROM pending", "pending")
WITH_LEGAL_ENTITY_SQL = _sql("SELECT * FROM with_lcp", "with_lcp")
ACCOUNT_DIMENSION_SQL = _sql("SELECT * FROM accounts", "accounts")
RESOLVE_ACCOUNTS_SQL = _sql("""SELECT w.*, a.account_id, a.sub_account_id FROM with_lcp w
LEFT JOIN accounts a ON w.party_id = a.party_id AND w.currency = a.currency
  AND w.sub_account_type = a.sub_account_type AND w.division = a.division""", "with_lcp", "accounts")
LOAD_CODE_SETS_SQL = _sql("SELECT * FROM codes", "codes")
COMMITTED_ATTEMPTS_SQL = _sql("SELECT * FROM committed", "committed")
COMMITTED_ERROR_ROWS_SQL = _sql("""SELECT e.* FROM charge_errors e
WHERE EXISTS (SELECT 1 FROM committed c WHERE c.batch_code = e.batch_code AND c.attempt = e.batch_attempt)""",
                                "committed")
LATEST_COMPLETED_RUN_SQL = """SELECT c.batch_code, c.attempt, c.watermark_low AS low, c.watermark_high AS high, c.created_at,
  coalesce(s.created_at, c.created_at) AS started_at
FROM (SELECT * FROM batch_history WHERE state = 'COMPLETED' ORDER BY created_at DESC, batch_code DESC, attempt DESC LIMIT 1) c
LEFT JOIN (SELECT batch_code, attempt, max(created_at) AS created_at FROM batch_history WHERE state = 'STARTED'
           GROUP BY ALL) s ON c.batch_code = s.batch_code AND c.attempt = s.attempt"""
LATEST_STARTED_RUN_SQL = """SELECT batch_code, attempt, watermark_low AS low, watermark_high AS high, created_at,
  created_at AS started_at
FROM batch_history WHERE state = 'STARTED' ORDER BY created_at DESC, batch_code DESC, attempt DESC LIMIT 1"""
VISIBLE_SUBSCRIPTIONS_SQL = _sql("""SELECT r.* FROM recurring_charges r
WHERE EXISTS (SELECT 1 FROM committed c WHERE c.batch_code = r.batch_code AND c.attempt = r.batch_attempt)
   OR EXISTS (SELECT 1 FROM (SELECT * FROM batch_history WHERE state = 'STARTED'
                             ORDER BY created_at DESC, batch_code DESC, attempt DESC LIMIT 1) s
              WHERE s.batch_code = r.batch_code AND s.attempt = r.batch_attempt AND s.created_at = r.ilm_dt)""",
                                 "committed")
CURRENT_CUTOFFS_SQL = _sql("SELECT * FROM current_cutoffs", "current_cutoffs")
SUBSCRIPTION_SCHEDULE_SQL = _sql("""SELECT s.subscription_id, s.source_id, s.frequency, w.cutoff, l.last_cutoff
FROM subs s JOIN windows w ON s.frequency = w.frequency LEFT JOIN last_cutoffs l ON s.source_id = l.source_id
WHERE s.status = 'ACTIVE'""", "subs", "windows", "last_cutoffs")
DUE_OCCURRENCES_SQL = _sql("SELECT * FROM due", "due")
CATCH_UP_BILLING_SQL = _sql("SELECT * FROM catch_up_due", "catch_up_due")
RETRY_OCCURRENCES_SQL = _sql(f"SELECT {OCC_COLS} FROM retry_occurrences", "retry_occurrences")
PENDING_OCCURRENCES_SQL = _sql("SELECT * FROM pending_occurrences", "pending_occurrences")
ADVANCE_CUTOFFS_SQL = _sql("""SELECT source_id, frequency, max(cutoff) AS cutoff FROM (
  SELECT source_id, frequency, cutoff FROM current_cutoffs
  UNION ALL SELECT source_id, frequency, cutoff FROM pending_occurrences)
WHERE source_id IS NOT NULL AND cutoff IS NOT NULL GROUP BY source_id, frequency""",
                           "current_cutoffs", "pending_occurrences")
VALIDATE_ONE_OFF_SQL = _sql("SELECT txn_id, sub_account_type, errors, outcome FROM one_off_validated",
                            "one_off_validated")
VALIDATE_OCCURRENCES_SQL = _sql("""SELECT subscription_id, source_id, cutoff, account_id, sub_account_id, errors,
  CASE WHEN len(errors) > 0 THEN 'retryable' ELSE 'ok' END AS outcome FROM occurrences_validated""",
                                "occurrences_validated")
ONE_OFF_ITEMS_SQL = _sql(f"SELECT {ITEM_COLS} FROM one_off_items_all", "one_off_items_all")
RECURRING_ITEMS_SQL = _sql(f"SELECT {ITEM_COLS} FROM recurring_items_all", "recurring_items_all")
GROUPING_KEYS_SQL = _sql(f"""SELECT txn_id, hash_string,
  CASE WHEN coalesce(adhoc_flag, 'N') = 'N' AND coalesce({_c('narrative')}, 'N') = 'N'
        AND coalesce(release_reserve_flag, 'N') = 'N' AND coalesce(release_waf_flag, 'N') = 'N'
        AND coalesce(fast_payment_flag, 'N') = 'N' AND coalesce(case_flag, 'N') = 'N' THEN CAST(0 AS BIGINT)
       ELSE CAST(('0x' || substr(md5(hash_string), 1, 8)) AS BIGINT) END AS group_hash
FROM one_off_items_all""", "one_off_items_all")
PRICE_CHARGES_SQL = _sql("""SELECT 'one_off' AS kind, txn_id, source_id, CAST(NULL AS TIMESTAMP) AS cutoff, currency,
  'PI_MBA' AS line_type, price, quantity, CAST(price * quantity AS DECIMAL(38,18)) AS amount
FROM one_off_validated WHERE outcome = 'ok'
UNION ALL
SELECT 'occurrence', txn_id, source_id, cutoff, currency, 'PI_RECUR', price, quantity,
  CAST(price * quantity AS DECIMAL(38,18)) FROM occurrences_validated_m WHERE len(errors) = 0""",
                         "one_off_validated", "occurrences_validated_m")
ROUND_AMOUNTS_SQL = f"""SELECT kind, txn_id, source_id, cutoff, currency, line_type, price, quantity,
  CASE coalesce(places, 2) WHEN 0 THEN CAST(round(amount, 0) AS DECIMAL(22,2)) WHEN 1 THEN CAST(round(amount, 1) AS DECIMAL(22,2))
    ELSE CAST(round(amount, 2) AS DECIMAL(22,2)) END AS amount
FROM ({PRICE_CHARGES_SQL}) LEFT JOIN ({_sql("SELECT * FROM places", "places")}) ON currency = place_currency"""
PARTY_ACCOUNTS_SQL = f"""SELECT {_c('a.party_id')} AS party_id, {_c('a.acct_id')} AS account_id,
  right({_c('a.lcp')}, 5) AS division, {_c('a.currency_cd')} AS currency, {_c('a.bill_cyc_id')} AS bill_cycle,
  {_c('s.sub_acct_type')} AS sub_account_type, max({_c('s.sub_acct_id')}) AS sub_account_id
FROM acct a JOIN sub_acct s ON {_c('a.acct_id')} = {_c('s.acct_id')}
WHERE {_c('a.status')} = 'ACTIVE' AND {_c('s.status')} = 'ACTIVE'
  AND {_c('s.sub_acct_type')} IN ('CHRG', 'FUND', 'CHBK', 'CRWD')
  AND (s.valid_to IS NULL OR s.valid_to > {AS_OF})
GROUP BY ALL"""

VALIDATE_SUBSCRIPTIONS_SQL = _sql("""SELECT txn_id, sub_account_type, errors,
  CASE WHEN len(errors) > 0 THEN 'ignored' ELSE 'ok' END AS outcome, recurring_id AS source_id
FROM messages_validated""", "messages_validated")
TO_SUBSCRIPTIONS_SQL = _sql(f"SELECT {SUB_COLS} FROM message_payloads WHERE outcome = 'ok'", "message_payloads")
LATEST_SUBSCRIPTIONS_SQL = _sql(f"""SELECT {SUB_COLS} FROM (SELECT source_id, m.* FROM (
  SELECT source_id, max({{'txn_id': txn_id, 'subscription_id': subscription_id, 'product_id': product_id,
  'lcp': lcp, 'division': division, 'party_id': party_id, 'sub_account_type': sub_account_type,
  'frequency': frequency, 'currency': currency, 'price': price, 'quantity': quantity, 'valid_from': valid_from,
  'valid_to': valid_to, 'status': status, 'created_at': created_at, 'updated_at': updated_at,
  'batch_code': batch_code, 'attempt': attempt}}) AS m
  FROM message_payloads WHERE outcome = 'ok' GROUP BY source_id))""", "message_payloads")
MERGE_SUBSCRIPTIONS_SQL = _sql("SELECT * FROM merged", "merged")
AUDIT_SUBSCRIPTIONS_SQL = _sql("SELECT * FROM audited", "audited")
ROUTE_OUTCOMES_SQL = _sql("""SELECT txn_id, sub_account_type, errors, outcome,
  CASE WHEN len(errors) = 0 THEN 'ok' ELSE 'failed' END AS side FROM one_off_validated""", "one_off_validated")
ONE_OFF_ERROR_ROWS_SQL = _sql(f"""SELECT txn_id, party_id, sub_account_type,
  CASE WHEN outcome = 'ignored' THEN 999 ELSE retry_count + 1 END AS retry_count,
  array_to_string(list_transform(errors, lambda e: e.code), chr(10)) AS code,
  array_to_string(list_transform(errors, lambda e: substr(e.message, 1, 2048)), chr(10)) AS reason,
  coalesce(first_failure, {DDATE}) AS first_failure, {BATCH} AS batch_code, {ATTEMPT} AS attempt,
  {STARTED} AS ingested_at
FROM one_off_validated WHERE outcome IN ('ignored', 'retryable')
UNION ALL
SELECT txn_id, party_id, sub_account_type, 999, 'UNHANDLED_EXCEPTION', 'missing required field ' || missing,
  coalesce(first_failure, {DDATE}), {BATCH}, {ATTEMPT}, {STARTED}
FROM one_off_ok WHERE missing IS NOT NULL""", "one_off_validated", "one_off_ok")
_CODES = "array_to_string(list_transform(errors, lambda e: e.code), chr(10))"
_REASONS = "array_to_string(list_transform(errors, lambda e: substr(e.message, 1, 2048)), chr(10))"
_PAYLOAD = """subscription_id, txn_id, source_id, product_id, lcp, division, party_id, sub_account_type, frequency,
  currency, price, quantity, valid_from, valid_to"""
CTES["recurring_errors_now"] = f"""SELECT {_PAYLOAD}, 'INACTIVE' AS status, CAST(NULL AS TIMESTAMP) AS cutoff,
  999 AS retry_count, coalesce(first_failure, {DDATE}) AS first_failure,
  CASE WHEN missing IS NULL THEN {_CODES} ELSE 'UNHANDLED_EXCEPTION' END AS code, coalesce(missing, {_REASONS}) AS reason,
  {BATCH} AS batch_code, {ATTEMPT} AS attempt, {STARTED} AS ingested_at, first_failure AS given_first
FROM message_payloads WHERE outcome = 'ignored' OR missing IS NOT NULL
UNION ALL
SELECT {_PAYLOAD}, status, cutoff, retry_count + 1, coalesce(first_failure, {DDATE}), {_CODES}, {_REASONS},
  {BATCH}, {ATTEMPT}, {STARTED}, first_failure FROM occurrences_validated_m WHERE len(errors) > 0
UNION ALL
SELECT {_PAYLOAD}, status, cutoff, 999, coalesce(first_failure, {DDATE}), 'UNHANDLED_EXCEPTION', missing,
  {BATCH}, {ATTEMPT}, {STARTED}, first_failure FROM occurrences_ok_m WHERE missing IS NOT NULL"""
CTES["one_off_errors_now"] = """SELECT CASE WHEN outcome = 'ignored' THEN 999 ELSE retry_count + 1 END AS retry_count,
  first_failure AS given_first FROM one_off_validated WHERE outcome <> 'ok'
UNION ALL SELECT 999, first_failure FROM one_off_ok WHERE missing IS NOT NULL"""
CTES["advanced"] = """SELECT source_id, frequency, max(cutoff) AS cutoff FROM (
  SELECT source_id, frequency, cutoff FROM current_cutoffs
  UNION ALL SELECT source_id, frequency, cutoff FROM pending_occurrences_m)
WHERE source_id IS NOT NULL AND cutoff IS NOT NULL GROUP BY source_id, frequency"""
CTES["failures"] = """SELECT 'one_off' AS kind, retry_count, given_first FROM one_off_errors_now
UNION ALL SELECT 'recurring', retry_count, given_first FROM recurring_errors_now"""
CTES["billed"] = f"""SELECT 'one_off' AS kind, {ITEM_COLS}, exact_amount AS line_price FROM one_off_items_all WHERE missing IS NULL
UNION ALL SELECT 'occurrence', {ITEM_COLS}, unit_price FROM recurring_items_all_m"""
CTES["run_counts"] = f"""SELECT (SELECT count(*) FROM latest) AS subscriptions_merged, (SELECT count(*) FROM audited) AS audited,
  (SELECT count(*) FROM failures WHERE kind = 'recurring' AND retry_count <> 999) AS recurring_failures,
  (SELECT count(*) FROM failures WHERE kind = 'one_off' AND retry_count <> 999) AS one_off_failures,
  (SELECT count(*) FROM billed) AS items, (SELECT count(*) FROM advanced) AS cutoffs,
  (SELECT count(*) FROM failures WHERE given_first IS NULL OR given_first = {DDATE}) AS first_failures,
  (SELECT count(*) FROM failures WHERE retry_count = 999) AS ignored"""
RECURRING_ERROR_ROWS_SQL = _sql("SELECT * EXCLUDE (given_first) FROM recurring_errors_now", "recurring_errors_now")
WRITE_ERRORS_SQL = _sql("SELECT (SELECT count(*) FROM one_off_errors_now) AS one_off, (SELECT count(*) FROM recurring_errors_now) AS recurring",
                        "one_off_errors_now", "recurring_errors_now")
WRITE_CUTOFFS_SQL = _sql(f"SELECT *, {BATCH} AS batch_code, {ATTEMPT} AS attempt, {STARTED} AS ingested_at FROM advanced", "advanced")
RUN_METRICS_SQL = _sql("SELECT * FROM run_counts", "run_counts")
FAILURE_GATE_SQL = _sql("""SELECT first_failures, items, percent, coalesce(percent > 10, false) AS breached
FROM (SELECT *, 100.0::DOUBLE * first_failures / nullif(first_failures + items, 0) AS percent FROM run_counts)""", "run_counts")
QUARANTINE_INCOMPLETE_SQL = _sql("""SELECT 'one_off' AS kind, txn_id, source_id, missing, 'UNHANDLED_EXCEPTION' AS code,
  999 AS retry_count FROM one_off_ok WHERE missing IS NOT NULL
UNION ALL SELECT 'occurrence', txn_id, source_id, missing, 'UNHANDLED_EXCEPTION', 999 FROM occurrences_ok
  WHERE missing IS NOT NULL
UNION ALL SELECT 'message', txn_id, source_id, missing, 'UNHANDLED_EXCEPTION', 999 FROM message_payloads
  WHERE missing IS NOT NULL""", "one_off_ok", "occurrences_ok", "message_payloads")
BILL_ITEMS_SQL = _sql(f"SELECT {ITEM_COLS} FROM billed", "billed")
BILL_ONE_OFF_CHARGES_SQL = _sql(f"SELECT {ITEM_COLS} FROM billed WHERE kind = 'one_off'", "billed")
BILL_RECURRING_CHARGES_SQL = _sql(f"SELECT {ITEM_COLS} FROM billed WHERE kind = 'occurrence'", "billed")
WRITE_ITEMS_SQL = _sql("SELECT count(*) AS items, count(*) AS lines FROM billed", "billed")
WITH_PRODUCT_CLASS_SQL = _sql("SELECT txn_id, product_id, product_class FROM billed", "billed")
MATCH_SUBSCRIPTIONS_SQL = _sql(f"""SELECT p.*, s.subscription_id FROM pending p
LEFT JOIN (SELECT {_c('source_id')} AS sid, subscription_id FROM recurring_charges) s
  ON p.recurring_id = s.sid WHERE p.recurring_id IS NOT NULL""", "pending")
PENDING_BACKLOG_SQL = f"""WITH n AS ({_normalized(_c('sa_type_cd'))})
SELECT n.*, {_c('d.char_val')} AS lcp, s.subscription_id FROM n
LEFT JOIN division_attrs d ON {_c('d.cis_division')} = n.division AND {_c('d.char_type_cd')} = 'BOLE'
LEFT JOIN (SELECT {_c('source_id')} AS sid, subscription_id FROM recurring_charges) s ON n.recurring_id = s.sid
WHERE n.status = 'UPLD'"""

_OWN = f"""SELECT {_c('s.sub_acct_id')} AS sub_account_id, {_c('s.acct_id')} AS account_id, x.party_id,
  right({_c('a.lcp')}, 5) AS division, {_c('a.currency_cd')} AS currency, {_c('a.acct_type')} AS account_type,
  {_c('s.sub_acct_type')} AS sub_account_type, {_c('a.bill_cyc_id')} AS bill_cycle
FROM sub_acct s JOIN acct a ON {_c('s.acct_id')} = {_c('a.acct_id')}
JOIN (SELECT {_c('per_id')} AS party, min({_c('per_id_nbr')}) AS party_id FROM party_ids
      WHERE {_c('id_type_cd')} = 'EXPRTYID' GROUP BY 1) x ON {_c('a.party_id')} = x.party
WHERE {_c('s.status')} = 'ACTIVE' AND {_c('a.acct_type')} IN ('CHRG', 'FUND', 'CHBK')"""
CTES["own_payers"] = _OWN
CTES["parents"] = f"""SELECT {_c('child_sa_id')} AS child, min(p.sub_account_id) AS parent FROM sub_acct_links l
JOIN own_payers p ON {_c('l.parent_sa_id')} = p.sub_account_id WHERE {_c('link_type_cd')} = 'C1_SAFCD' GROUP BY 1"""
CTES["hierarchy"] = """SELECT o.*, p.sub_account_id AS parent_sub_account_id, p.account_id AS parent_account_id,
  p.party_id AS parent_party_id
FROM own_payers o LEFT JOIN parents ON o.sub_account_id = parents.child
JOIN own_payers p ON p.sub_account_id = coalesce(parents.parent, o.sub_account_id)"""
CTES["discounted"] = """SELECT kind, product_id, currency, CASE coalesce(places, 2) WHEN 0 THEN CAST(round(half, 0) AS DECIMAL(22,2))
    WHEN 1 THEN CAST(round(half, 1) AS DECIMAL(22,2)) ELSE CAST(round(half, 2) AS DECIMAL(22,2)) END AS amount
FROM (SELECT *, CAST(price * (quantity + least(quantity, 1000)) AS DECIMAL(37,18)) * CAST(0.5 AS DECIMAL(1,1)) AS half FROM (
  SELECT 'one_off' AS kind, product_id, currency, price, quantity FROM one_off_ok WHERE missing IS NULL
  UNION ALL SELECT 'occurrence', product_id, currency, price, quantity FROM occurrences_ok_m) WHERE coalesce(price >= 0, true))
LEFT JOIN places ON currency = place_currency"""
BILLING_HIERARCHY_SQL = _sql("SELECT * FROM hierarchy", "hierarchy")
PARENT_STATEMENTS_SQL = _sql("""SELECT coalesce(h.parent_sub_account_id, b.sub_account_id) AS payer_sub_account_id,
  min(coalesce(h.parent_account_id, b.account_id)) AS payer_account_id, b.currency, count(*) AS items,
  count(DISTINCT b.sub_account_id) AS members, CAST(sum(b.amount) AS DECIMAL(32,2)) AS amount
FROM billed b LEFT JOIN hierarchy h ON b.sub_account_id = h.sub_account_id GROUP BY 1, b.currency""", "billed", "hierarchy")
RULE_CHANGE_DRY_RUN_SQL = _sql("""SELECT kind, product_id, currency, count(*) FILTER (NOT new) AS items,
  CAST(coalesce(sum(amount) FILTER (NOT new), 0) AS DECIMAL(32,2)) AS amount, count(*) FILTER (new) AS new_items,
  CAST(coalesce(sum(amount) FILTER (new), 0) AS DECIMAL(32,2)) AS new_amount
FROM (SELECT kind, product_id, currency, amount, false AS new FROM billed
      UNION ALL SELECT kind, product_id, currency, amount, true FROM discounted)
GROUP BY ALL HAVING count(*) FILTER (NOT new) > 0""", "billed", "discounted")

# -- published tables, without the ids that each run derives from content --------------
CTES["stored"] = f"""SELECT b.* REPLACE ({", ".join(f"coalesce({c}, 'N') AS {c}" for c in (
    "adhoc_flag", "fast_payment_flag", "individual_flag", "release_reserve_flag", "release_waf_flag", "narrative", "case_flag"))},
  coalesce(amount, 0) AS amount), amount AS line_amount, CASE kind WHEN 'one_off' THEN 'PI_MBA' ELSE 'PI_RECUR' END AS line_type,
  coalesce(quantity, 1) AS line_quantity, CAST(CAST(accrued_at AS DATE) AS TIMESTAMP) AS accrual_day FROM billed b"""


def _plain(expr: str) -> str:
    """Decimal text without trailing fractional zeros or a zero before the point."""
    text = f"regexp_replace(CAST(CAST({expr} AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')"
    return f"regexp_replace({text}, '^(-?)0\\.', '\\1.')"


ASSIGN_IDS_SQL = _sql("SELECT txn_id, source_id, cutoff FROM billed", "billed")
ITEM_LINES_SQL = _sql("SELECT line_type, line_amount AS amount, line_price AS price, currency, quantity FROM stored", "stored")
STAMP_OUTPUTS_SQL = _sql(f"""SELECT {ITEM_COLS}, {BATCH} AS batch_code, {ATTEMPT} AS attempt, {STARTED} AS ingested_at,
  {STARTED} AS created_at, 'Y' AS archive_flag FROM stored""", "stored")
PUBLISH_HEADERS_SQL = _sql(f"""SELECT sub_account_id, accrual_day AS start_date, accrual_day AS end_date, accrual_day AS bill_after,
  'Miscellaneous charge' AS description, CASE status WHEN 'ACTIVE' THEN '10' ELSE '20' END AS status,
  coalesce(frequency, ' ') AS frequency, product_id, adhoc_flag,
  CASE adhoc_flag WHEN 'Y' THEN 'ADHOCGRP0001' ELSE ' ' END AS group_reference, {STARTED} AS created_at, {STARTED} AS ingested_at
FROM stored""", "stored")
PUBLISH_ATTRIBUTES_SQL = _sql(f"""SELECT product_id, quantity, amount, adhoc_flag, fast_payment_flag, individual_flag,
  release_reserve_flag, release_waf_flag, narrative, event_id, debt_date, source_type, source_id, case_flag AS case_identifier,
  CASE WHEN adhoc_flag = 'N' AND coalesce({_c('narrative')}, 'N') = 'N' AND release_reserve_flag = 'N' AND release_waf_flag = 'N'
    AND fast_payment_flag = 'N' AND case_flag = 'N' THEN 0 ELSE CAST(('0x' || substr(md5(hash_string), 1, 8)) AS BIGINT) END AS group_hash
FROM stored WHERE source_type IS DISTINCT FROM 'REC_CHG'""", "stored")
PUBLISH_LINES_SQL = _sql(f"""SELECT '1' AS line_seq, line_amount AS amount, line_amount AS precise_amount, currency,
  'Miscellaneous charge' AS description, {STARTED} AS ingested_at FROM stored""", "stored")
PUBLISH_CHARGE_TRAITS_SQL = _sql(f"""SELECT 'NON_ZERO' AS char_type, accrual_day AS effective_date,
  strftime(accrual_day, '%Y-%m-%d') AS char_value FROM stored
WHERE product_id IN (SELECT {_c('priceitem_cd')} FROM product_attrs WHERE {_c('char_type_cd')} = 'NON_ZERO')""", "stored")
PUBLISH_LINE_TRAITS_SQL = _sql(f"""SELECT 'BCL-TYPE' AS char_type, line_type AS char_val, ' ' AS adhoc_char_val FROM stored
UNION ALL SELECT 'DNTRERT', 'Y', ' ' FROM stored
UNION ALL SELECT CASE line_type WHEN 'PI_MBA' THEN 'TXN_VOL' ELSE 'NUMBER' END, ' ', {_plain('line_quantity')} FROM stored
UNION ALL SELECT 'RECRRATE', ' ', {_plain('line_price')} FROM stored WHERE line_type = 'PI_RECUR'""", "stored")
ITEM_ATTRIBUTES_SQL = _sql("""SELECT product_id, quantity, adhoc_flag, fast_payment_flag, individual_flag, release_reserve_flag,
  release_waf_flag, narrative, case_id, event_id, debt_date, source_type, source_id, line_amount AS amount FROM stored""", "stored")
STREAM_STAGED_CHARGES_SQL = _sql("SELECT * FROM normalized WHERE status = 'UPLD'", "normalized")

# -- checks of charges, items, accounts and subscriptions ------------------------------
CTES["done"] = """SELECT h.batch_code, h.attempt, watermark_low AS low, watermark_high AS high FROM batch_history h
JOIN committed c ON h.batch_code = c.batch_code AND h.attempt = c.attempt WHERE state = 'COMPLETED'"""
CTES["expected"] = """SELECT txn_id, sub_account_type, list(DISTINCT CASE coalesce(places, 2)
    WHEN 0 THEN CAST(round(price * quantity, 0) AS DECIMAL(22,2)) WHEN 1 THEN CAST(round(price * quantity, 1) AS DECIMAL(22,2))
    ELSE CAST(round(price * quantity, 2) AS DECIMAL(22,2)) END) AS amounts
FROM normalized LEFT JOIN places ON currency = place_currency
WHERE recurring_id IS NULL AND price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL"""
CTES["applied_messages"] = f"""SELECT * FROM (SELECT n.*, {_c('char_val')} AS lcp, d.batch_code AS batch, d.high
  FROM normalized n JOIN done d ON ingested_at > low AND ingested_at <= high
  LEFT JOIN division_attrs ON {_c('cis_division')} = division AND {_c('char_type_cd')} = 'BOLE'
  WHERE status = 'UPLD' AND recurring_id IS NOT NULL)
WHERE len({MESSAGE_RULES}) = 0 AND txn_id IS NOT NULL AND party_id IS NOT NULL AND division IS NOT NULL
  AND valid_from IS NOT NULL AND valid_to IS NOT NULL"""
CTES["applied"] = f"""SELECT recurring_id AS source_id, batch AS batch_code, txn_id, recurring_rate AS price, quantity, valid_from,
  vt AS valid_to, CASE WHEN valid_from > vt OR upper(coalesce(cancel_flag, '')) = 'Y' THEN 'INACTIVE' ELSE 'ACTIVE' END AS status,
  high, ingested_at FROM (SELECT *, {OPEN_END} AS vt FROM applied_messages)"""
_ALIKE = "PARTITION BY party_id, division, sub_account_type, currency, product_id, price, quantity ORDER BY ingested_at"
CTES["alike_marked"] = f"""SELECT *, coalesce(ingested_at > lag(ingested_at) OVER ({_ALIKE}) + INTERVAL 24 HOUR, true) AS new
FROM normalized WHERE status = 'UPLD' AND recurring_id IS NULL AND party_id IS NOT NULL AND product_id IS NOT NULL
  AND price IS NOT NULL AND quantity IS NOT NULL"""
CTES["alike_numbered"] = f"SELECT *, sum(new::INT) OVER ({_ALIKE}) AS number FROM alike_marked"
CTES["several_accounts"] = """SELECT party_id, division, currency, sub_account_type, count(*) AS matches,
  list_sort(list(DISTINCT sub_account_id)) AS sub_account_ids FROM accounts
WHERE party_id IS NOT NULL AND division IS NOT NULL AND currency IS NOT NULL AND sub_account_type IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""
MISPRICED_ITEMS_SQL = _sql(f"""SELECT item_id, i.batch_code, txn_id, sub_account_type, {_c('i.currency_cd')} AS currency, amount,
  list_sort(amounts) AS expected
FROM billed_items i JOIN committed c ON i.batch_code = c.batch_code AND i.batch_attempt = c.attempt
JOIN expected e ON txn_id = {_c('txn_header_id')} AND sub_account_type = {_t('sub_acct_type')}
WHERE source_type IS DISTINCT FROM 'REC_CHG' AND NOT list_contains(amounts, amount)""", "committed", "expected")
REPEATED_SUBMISSIONS_SQL = _sql("""SELECT party_id, division, sub_account_type, currency, product_id, price, quantity,
  min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS submissions,
  coalesce(list_sort(list(DISTINCT txn_id) FILTER (txn_id IS NOT NULL)), []) AS txn_ids
FROM alike_numbered GROUP BY party_id, division, sub_account_type, currency, product_id, price, quantity, number
HAVING count(*) > 1""", "alike_numbered")
AMBIGUOUS_ACCOUNTS_SQL = _sql("""SELECT s.party_id, s.division, s.currency, s.sub_account_type, sub_account_ids,
  count(b.kind) AS items, CAST(coalesce(sum(amount), 0) AS DECIMAL(32,2)) AS amount,
  CAST(coalesce(sum(amount), 0) - round(coalesce(sum(amount), 0)::DOUBLE / matches, 2) AS DECIMAL(32,2)) AS excess
FROM several_accounts s LEFT JOIN billed b ON s.party_id = b.party_id AND s.division = b.division AND s.currency = b.currency
  AND s.sub_account_type = b.sub_account_type
GROUP BY s.party_id, s.division, s.currency, s.sub_account_type, sub_account_ids, matches""", "several_accounts", "billed")
SUBSCRIPTION_VERSIONS_SQL = _sql("""SELECT source_id, batch_code, txn_id, price, quantity, valid_from, valid_to, status,
  high AS in_force_from, lead(high) OVER (PARTITION BY source_id ORDER BY high, batch_code) AS in_force_to
FROM (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY source_id, batch_code ORDER BY txn_id DESC, ingested_at DESC,
  price DESC, quantity DESC NULLS LAST, valid_from DESC, valid_to DESC, status DESC) = 1)""", "applied")
RECURRING_FORECAST_SQL = _sql("""SELECT CAST(date_trunc('month', cutoff) AS DATE) AS month, frequency, currency,
  count(DISTINCT subscription_id) AS subscriptions, count(*) AS periods, CAST(sum(CASE coalesce(places, 2)
    WHEN 0 THEN CAST(round(price * quantity, 0) AS DECIMAL(22,2)) WHEN 1 THEN CAST(round(price * quantity, 1) AS DECIMAL(22,2))
    ELSE CAST(round(price * quantity, 2) AS DECIMAL(22,2)) END) AS DECIMAL(32,2)) AS amount
FROM subs JOIN windows USING (frequency) LEFT JOIN places ON currency = place_currency
WHERE status = 'ACTIVE' AND cutoff > TIMESTAMP '2026-06-30' AND cutoff <= TIMESTAMP '2026-12-31'
  AND cutoff >= CAST(valid_from AS DATE) AND cutoff <= valid_to GROUP BY ALL""", "subs", "windows", "places")

CTES["incoming"] = f"""SELECT date_trunc('hour', ingested_at) AS hour, division,
  CASE WHEN recurring_id IS NULL THEN {ONE_OFF_RULES} ELSE {MESSAGE_RULES} END AS errors
FROM (SELECT n.*, (SELECT min({_c('char_val')}) FROM division_attrs WHERE {_c('cis_division')} = division
  AND {_c('char_type_cd')} = 'BOLE') AS lcp FROM normalized n WHERE status = 'UPLD')"""
CTES["missed"] = f"""SELECT n.* FROM normalized n WHERE status = 'UPLD' AND recurring_id IS NULL AND ingested_at <= {LOW}
  AND NOT EXISTS (SELECT 1 FROM done WHERE ingested_at > low AND ingested_at <= high)
  AND NOT EXISTS (SELECT 1 FROM billed_items i JOIN committed c ON i.batch_code = c.batch_code AND i.batch_attempt = c.attempt
    WHERE source_type IS DISTINCT FROM 'REC_CHG' AND {_c('txn_header_id')} = txn_id AND {_t('sub_acct_type')} = sub_account_type)
  AND NOT EXISTS (SELECT 1 FROM charge_errors i JOIN committed c ON i.batch_code = c.batch_code AND i.batch_attempt = c.attempt
    WHERE {_c('txn_header_id')} = txn_id AND {_t('sa_type_cd')} = sub_account_type)"""
CTES["attempts"] = """SELECT h.batch_code, h.attempt, max(c.attempt) AS committed, bool_or(state = 'FAILED') AS failed,
  (h.batch_code, h.attempt) = (SELECT (batch_code, attempt) FROM batch_history WHERE state = 'COMPLETED'
    ORDER BY created_at DESC, batch_code DESC, attempt DESC LIMIT 1) AS latest
FROM batch_history h LEFT JOIN committed c ON h.batch_code = c.batch_code GROUP BY ALL"""
WATCH_INCOMING_CHARGES_SQL = _sql("""SELECT hour, division, count(*) AS charges, count(*) FILTER (len(errors) > 0) AS failed,
  list_sort(list_distinct(flatten(list(list_transform(errors, lambda e: e.code))))) AS codes,
  count(*) FILTER (len(errors) > 0) * 10 > count(*) AS breached
FROM incoming GROUP BY hour, division""", "incoming")
MISSED_CHARGES_SQL = _sql("SELECT txn_id, sub_account_type FROM missed", "missed")
PURGE_FAILED_ATTEMPTS_SQL = _sql("\nUNION ALL ".join(f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT dead) AS kept,
  count(*) FILTER (dead) AS removed
FROM (SELECT NOT coalesce(latest, false) AND coalesce(t.batch_attempt <> committed, true)
    AND (coalesce(t.batch_attempt < committed, t.batch_attempt < (SELECT attempt FROM committed c WHERE c.batch_code = t.batch_code), false)
      OR coalesce(failed, false)) AS dead
  FROM {table} t LEFT JOIN attempts a ON t.batch_code = a.batch_code AND t.batch_attempt = a.attempt)"""
    for table in ("billed_items", "billed_lines", "charge_errors", "recurring_errors", "recurring_cutoffs")), "attempts", "committed")
