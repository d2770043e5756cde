"""DuckDB statements that state the income results independently of the Spark jobs.

They read the raw tables as views named after them and rebuild the chain
another way: records are cut out of the bodies with regular expressions,
daily rates come from an as-of join, the open version of each receipt is
found as the run of consecutive batches that ends in the last batch, and
the facts follow from there.  Calendar 2016-01-01 to 2025-12-31.
"""

CHAIN_TEMPLATE = r"""
WITH docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, batch_id, upper(trim(currency)) AS currency, fetched_at, body,
         regexp_extract(body, '^\s*<\?xml[^>]*\?>\s*<([A-Za-z_][A-Za-z0-9_]*)', 1) AS root
  FROM rate_documents
  WHERE status = 200 AND body IS NOT NULL AND {doc_filter}
),
usable AS (
  SELECT * REPLACE (regexp_replace(body, '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>', '', 'g') AS body)
  FROM docs WHERE root <> '' AND suffix(rtrim(body), '</' || root || '>')
),
records AS (
  SELECT doc_id, batch_id, currency, fetched_at, r.rec, r.pos
  FROM usable,
       LATERAL (SELECT unnest(regexp_extract_all(body, '<Record\b[^>]*>.*?</Record>')) AS rec,
                       generate_subscripts(regexp_extract_all(body, '<Record\b[^>]*>.*?</Record>'), 1) AS pos) r
),
candidates AS (
  SELECT currency, doc_id, batch_id, fetched_at, pos,
         try_strptime(regexp_extract(rec, 'Date="([^"]*)"', 1), '%d.%m.%Y')::DATE AS quote_date,
         TRY_CAST(trim(regexp_extract(rec, '<Nominal>([^<]*)</Nominal>', 1)) AS INTEGER) AS nominal,
         regexp_extract(rec, '<Value>([^<]*)</Value>', 1) AS value_text
  FROM records
),
valid AS (
  SELECT *, CAST(replace(value_text, ',', '.') AS DECIMAL(18,4)) AS rate
  FROM candidates
  WHERE quote_date IS NOT NULL AND nominal IS NOT NULL AND regexp_full_match(value_text, '[0-9]+,[0-9]{0,4}')
),
quotes AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY currency, quote_date ORDER BY fetched_at DESC, doc_id DESC, pos DESC) = 1
),
usd AS (SELECT quote_date, rate, batch_id FROM quotes WHERE currency = 'USD'),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) BETWEEN (SELECT min(quote_date) FROM usd) AND (SELECT max(quote_date) FROM usd)
),
daily AS (
  SELECT CAST(strftime(days.day, '%Y%m%d') AS INTEGER) AS date_id, days.day, usd.rate, usd.batch_id
  FROM days ASOF JOIN usd ON days.day >= usd.quote_date
),
staged AS (
  SELECT entry_id, batch_id, taxpayer_id,
         CAST(strftime(CAST(receipt_date AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
         CASE WHEN CAST(exchange_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
              THEN CAST(strftime(CAST(exchange_date AS DATE), '%Y%m%d') AS INTEGER) END AS exchange_date_id,
         income_usd, exchange_value, exchange_rate,
         row_number() OVER (PARTITION BY batch_id, taxpayer_id, CAST(receipt_date AS DATE) ORDER BY entry_id) AS lot_order
  FROM income_book
  WHERE CAST(receipt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
),
keyed AS (
  SELECT *,
         substr(sha256(concat_ws('||', taxpayer_id, date_id, lot_order)), 1, 32) AS natural_key,
         substr(sha256(concat_ws('||', taxpayer_id, date_id, lot_order,
                coalesce(CAST(CAST(round(income_usd, 2) AS DECIMAL(38,2)) AS VARCHAR), 'null'),
                coalesce(CAST(exchange_date_id AS VARCHAR), 'null'),
                coalesce(CAST(CAST(round(exchange_value, 2) AS DECIMAL(38,2)) AS VARCHAR), 'null'),
                coalesce(CAST(CAST(round(exchange_rate, 2) AS DECIMAL(38,2)) AS VARCHAR), 'null'))), 1, 32) AS version_key
  FROM staged
),
batch_rank AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS r FROM (SELECT DISTINCT batch_id FROM keyed)
),
ranked AS (
  SELECT k.*, b.r, b.r - row_number() OVER (PARTITION BY k.natural_key, k.version_key ORDER BY b.r) AS run
  FROM keyed k JOIN batch_rank b USING (batch_id)
),
versions AS (
  SELECT arg_min(ranked, ranked.r) AS v, min(r) AS first_r, max(r) AS last_r
  FROM ranked
  GROUP BY natural_key, version_key, run
),
history AS (
  SELECT v.entry_id AS history_id, v.natural_key, v.batch_id, nb.batch_id AS end_batch_id, v.version_key, v.taxpayer_id,
         v.date_id, CAST(v.lot_order AS INTEGER) AS lot_order, v.income_usd, v.exchange_date_id, v.exchange_value, v.exchange_rate
  FROM versions LEFT JOIN batch_rank nb ON nb.r = versions.last_r + 1
),
open_versions AS (
  SELECT v FROM versions WHERE last_r = (SELECT max(r) FROM batch_rank)
),
rated AS (
  SELECT v.natural_key, v.taxpayer_id, v.date_id, v.batch_id, v.income_usd, v.exchange_value,
         v.exchange_date_id, v.exchange_rate, a.rate AS receipt_rate, s.rate AS sale_rate
  FROM open_versions
  LEFT JOIN daily a ON a.date_id = v.date_id
  LEFT JOIN daily s ON s.date_id = v.exchange_date_id
),
facts AS (
  SELECT natural_key, 'income' AS kind, taxpayer_id, date_id, batch_id,
         CAST(round(income_usd * receipt_rate, 4) AS DECIMAL(19,4)) AS amount_rub
  FROM rated WHERE income_usd IS NOT NULL AND receipt_rate IS NOT NULL
  UNION ALL
  SELECT natural_key, 'fx_gain', taxpayer_id, date_id, batch_id,
         CAST(round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) AS DECIMAL(19,4))
  FROM rated
  WHERE exchange_value IS NOT NULL AND sale_rate IS NOT NULL AND receipt_rate IS NOT NULL
    AND round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) > 0
)
"""

INCOME_CHAIN = CHAIN_TEMPLATE.replace("{doc_filter}", "TRUE")
# Rates known before batch 6 ran: documents of earlier batches only.
EARLIER_CHAIN = CHAIN_TEMPLATE.replace("{doc_filter}", "batch_id < 6")

QUARTERLY_INCOME_SQL = INCOME_CHAIN + """
SELECT taxpayer_id, CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       CAST(sum(amount_rub) AS DECIMAL(38,4)) AS income_rub
FROM facts GROUP BY ALL
"""

QUARTERLY_INCOME_BY_SALE_DAY_SQL = INCOME_CHAIN + """
, booked AS (
  SELECT f.taxpayer_id, f.date_id AS day, 0 AS sale_rub, f.amount_rub AS receipt_rub FROM facts f
  UNION ALL
  SELECT f.taxpayer_id, CASE WHEN f.kind = 'fx_gain' THEN r.exchange_date_id ELSE f.date_id END, f.amount_rub, 0
  FROM facts f JOIN rated r USING (natural_key)
)
SELECT taxpayer_id, CAST(day // 10000 AS INTEGER) AS year, CAST((day // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       CAST(sum(sale_rub) AS DECIMAL(38,4)) AS sale_day_rub, CAST(sum(receipt_rub) AS DECIMAL(38,4)) AS receipt_day_rub,
       CAST(sum(sale_rub) - sum(receipt_rub) AS DECIMAL(38,4)) AS difference_rub
FROM booked GROUP BY 1, 2, 3
"""

QUARTERLY_INCOME_RESTATEMENTS_SQL = INCOME_CHAIN + """
, rated_versions AS (
  SELECT h.*, a.rate AS receipt_rate, s.rate AS sale_rate
  FROM history h LEFT JOIN daily a ON a.date_id = h.date_id LEFT JOIN daily s ON s.date_id = h.exchange_date_id
),
version_facts AS (
  SELECT taxpayer_id, date_id, batch_id, end_batch_id, CAST(round(income_usd * receipt_rate, 4) AS DECIMAL(19,4)) AS rub
  FROM rated_versions WHERE income_usd IS NOT NULL AND receipt_rate IS NOT NULL
  UNION ALL
  SELECT taxpayer_id, date_id, batch_id, end_batch_id,
         CAST(round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) AS DECIMAL(19,4)) AS gain
  FROM rated_versions WHERE round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) > 0
),
steps AS (
  SELECT batch_id AS b, lag(batch_id) OVER (ORDER BY batch_id) AS before_b
  FROM (SELECT DISTINCT batch_id FROM income_book WHERE batch_id IS NOT NULL)
),
totals AS (
  SELECT b, taxpayer_id, date_id // 10000 AS year, (date_id // 100 % 100 - 1) // 3 + 1 AS quarter, sum(rub) AS rub
  FROM steps JOIN version_facts ON batch_id <= b AND (end_batch_id IS NULL OR end_batch_id > b)
  GROUP BY ALL
),
compared AS (
  SELECT s.b, t.taxpayer_id, t.year, t.quarter, sum(t.rub) FILTER (WHERE t.b = s.before_b) AS before_rub, sum(t.rub) FILTER (WHERE t.b = s.b) AS after_rub
  FROM steps s JOIN totals t ON t.b IN (s.b, s.before_b)
  WHERE s.before_b IS NOT NULL
  GROUP BY ALL
)
SELECT b AS batch_id, taxpayer_id, CAST(year AS INTEGER), CAST(quarter AS INTEGER), CAST(before_rub AS DECIMAL(38,4)), CAST(after_rub AS DECIMAL(38,4)),
       CAST(coalesce(after_rub, 0) - coalesce(before_rub, 0) AS DECIMAL(38,4)) AS change_rub
FROM compared WHERE before_rub IS DISTINCT FROM after_rub
"""

RATE_NOMINAL_NORMALISED_SQL = INCOME_CHAIN + """
, spans AS (SELECT currency, min(quote_date) AS lo, max(quote_date) AS hi FROM quotes WHERE nominal >= 1 GROUP BY currency),
currency_days AS (
  SELECT currency, CAST(d AS DATE) AS day
  FROM spans, range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) BETWEEN lo AND hi
)
SELECT c.currency, c.day, q.rate, q.nominal,
       -- Whole units of 1e-8, rounded half up by integer division.
       CAST((CAST(q.rate * 10000 AS HUGEINT) * 20000 + q.nominal) // (2 * q.nominal) AS DECIMAL(30,0)) * CAST(0.00000001 AS DECIMAL(8,8)) AS unit_rate
FROM currency_days c ASOF JOIN (SELECT * FROM quotes WHERE nominal >= 1) q ON c.currency = q.currency AND c.day >= q.quote_date
"""

BUILD_INCOME_FACTS_SQL = INCOME_CHAIN + """
SELECT natural_key, kind, taxpayer_id, date_id, batch_id, amount_rub FROM facts
"""

YEARLY_INCOME_SQL = INCOME_CHAIN + """
SELECT taxpayer_id, CAST(date_id // 10000 AS INTEGER) AS year,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE kind = 'income'), 0) AS DECIMAL(38,4)) AS income_rub,
       CAST(coalesce(sum(amount_rub) FILTER (WHERE kind = 'fx_gain'), 0) AS DECIMAL(38,4)) AS gain_rub,
       CAST(sum(amount_rub) AS DECIMAL(38,4)) AS total_rub,
       count(*) FILTER (WHERE kind = 'income') AS receipts
FROM facts GROUP BY ALL
"""


PARSE_RATE_QUOTES_SQL = INCOME_CHAIN + """
SELECT currency, quote_date, nominal, rate, doc_id, fetched_at FROM quotes
"""

QUOTE_INTERVALS_SQL = INCOME_CHAIN + """
SELECT currency, quote_date AS valid_from,
       coalesce(CAST(lead(quote_date) OVER (PARTITION BY currency ORDER BY quote_date) - 1 AS DATE), quote_date) AS valid_to, rate
FROM quotes
"""

REFRESH_DAILY_RATES_SQL = INCOME_CHAIN + """
SELECT date_id, day, rate, batch_id FROM daily
"""

RATE_MONTHLY_SUMMARY_SQL = INCOME_CHAIN + """
SELECT currency, CAST(date_trunc('month', quote_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS quotes,
       arg_min(rate, quote_date) AS first_rate, arg_max(rate, quote_date) AS last_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, CAST(avg(rate) AS DOUBLE) AS mean_rate
FROM quotes GROUP BY ALL
"""

RATE_DAILY_CHANGES_SQL = INCOME_CHAIN + """
SELECT * FROM (
  SELECT currency, quote_date, lag(quote_date) OVER w AS prev_date, rate, lag(rate) OVER w AS prev_rate,
         CAST(rate - lag(rate) OVER w AS DECIMAL(18,4)) AS change,
         100.0 * CAST(rate - lag(rate) OVER w AS DOUBLE) / CAST(lag(rate) OVER w AS DOUBLE) AS change_pct,
         CAST(quote_date - lag(quote_date) OVER w AS INTEGER) AS gap_days
  FROM quotes WINDOW w AS (PARTITION BY currency ORDER BY quote_date)
) WHERE prev_date IS NOT NULL
"""

QUOTE_CONFLICTS_SQL = INCOME_CHAIN + """
SELECT v.currency, v.quote_date, CAST(count(DISTINCT v.rate) AS INTEGER) AS distinct_rates,
       min(v.rate) AS min_rate, max(v.rate) AS max_rate, any_value(q.rate) AS kept_rate
FROM valid v JOIN quotes q USING (currency, quote_date)
GROUP BY v.currency, v.quote_date HAVING count(DISTINCT v.rate) >= 2
"""

DAILY_RATES_EXTEND_LAST_SQL = INCOME_CHAIN + """
, firsts AS (SELECT currency, min(quote_date) AS first_day FROM quotes GROUP BY currency),
cal AS (
  SELECT f.currency, CAST(d AS DATE) AS day
  FROM firsts f, range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) >= f.first_day
)
SELECT cal.currency, cal.day, q.rate, q.quote_date, CAST(cal.day - q.quote_date AS INTEGER) AS stale_days
FROM cal ASOF JOIN quotes q ON cal.currency = q.currency AND cal.day >= q.quote_date
"""

STAGE_INCOME_SNAPSHOT_SQL = INCOME_CHAIN + """
SELECT entry_id, taxpayer_id, date_id, CAST(lot_order AS INTEGER) AS lot_order, natural_key, version_key,
       income_usd, exchange_date_id, exchange_value, exchange_rate
FROM keyed WHERE batch_id = 6
"""

MERGE_INCOME_HISTORY_SQL = INCOME_CHAIN + """
SELECT * FROM history
"""

HISTORY_AS_OF_BATCH_SQL = INCOME_CHAIN + """
SELECT natural_key, history_id, taxpayer_id, date_id, lot_order, income_usd, exchange_date_id, exchange_value, exchange_rate
FROM history WHERE batch_id <= 3 AND (end_batch_id IS NULL OR end_batch_id > 3)
"""

INCOME_CHANGE_LOG_SQL = INCOME_CHAIN + """
, events AS (
  SELECT batch_id, taxpayer_id, natural_key, 1 AS o, 0 AS c FROM history
  UNION ALL
  SELECT end_batch_id, taxpayer_id, natural_key, 0, 1 FROM history WHERE end_batch_id IS NOT NULL
), per_key AS (
  SELECT batch_id, taxpayer_id, natural_key, max(o) AS o, max(c) AS c FROM events GROUP BY ALL
)
SELECT batch_id, taxpayer_id,
       count(*) FILTER (WHERE o = 1 AND c = 0) AS inserted,
       count(*) FILTER (WHERE o = 1 AND c = 1) AS updated,
       count(*) FILTER (WHERE o = 0 AND c = 1) AS deleted
FROM per_key GROUP BY ALL
"""

LATE_RECEIPTS_SQL = INCOME_CHAIN + """
, firsts AS (
  SELECT h.* FROM history h
  WHERE h.batch_id >= 2 AND h.batch_id = (SELECT min(batch_id) FROM history x WHERE x.natural_key = h.natural_key)
), run_days AS (SELECT batch_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS run_day FROM batches)
SELECT f.natural_key, f.batch_id, f.taxpayer_id, f.date_id, f.income_usd,
       CAST(cur.run_day - strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE AS INTEGER) AS days_late
FROM firsts f
JOIN run_days cur ON cur.batch_id = f.batch_id
JOIN run_days prev ON prev.batch_id = f.batch_id - 1
WHERE strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE < prev.run_day
"""

DROPPED_RECEIPTS_SQL = INCOME_CHAIN + """
SELECT entry_id, taxpayer_id,
       CASE WHEN receipt_date IS NULL THEN 'no_date'
            WHEN NOT (CAST(receipt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31') THEN 'outside_calendar'
            WHEN income_usd IS NULL THEN 'no_amount'
            ELSE 'no_rate' END AS reason
FROM income_book b
WHERE batch_id = 6 AND (receipt_date IS NULL
   OR NOT (CAST(receipt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31')
   OR income_usd IS NULL
   OR CAST(receipt_date AS DATE) NOT IN (SELECT day FROM daily))
"""

FX_GAIN_DETAILS_SQL = INCOME_CHAIN + """
SELECT natural_key, taxpayer_id, date_id, exchange_date_id, exchange_value, receipt_rate, sale_rate,
       CAST(round(exchange_value * receipt_rate, 4) AS DECIMAL(19,4)) AS base_rub,
       CAST(round(exchange_value * sale_rate, 4) AS DECIMAL(19,4)) AS sale_rub,
       CAST(round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) AS DECIMAL(19,4)) AS difference,
       round(exchange_value * sale_rate, 4) - round(exchange_value * receipt_rate, 4) > 0 AS booked
FROM rated
WHERE exchange_value IS NOT NULL AND exchange_date_id IS NOT NULL AND receipt_rate IS NOT NULL AND sale_rate IS NOT NULL
"""

LEDGER_RATE_DEVIATION_SQL = INCOME_CHAIN + """
SELECT natural_key, taxpayer_id, exchange_date_id, exchange_rate AS bank_rate, sale_rate AS official_rate,
       100.0 * CAST(exchange_rate - sale_rate AS DOUBLE) / CAST(sale_rate AS DOUBLE) AS deviation_pct
FROM rated WHERE exchange_rate IS NOT NULL AND exchange_date_id IS NOT NULL AND sale_rate IS NOT NULL
"""

MONTHLY_INCOME_TOTALS_SQL = INCOME_CHAIN + """
SELECT CAST(strptime(CAST(f.date_id // 100 * 100 + 1 AS VARCHAR), '%Y%m%d') AS DATE) AS month,
       count(DISTINCT f.taxpayer_id) AS taxpayers,
       CAST(coalesce(sum(r.income_usd) FILTER (WHERE f.kind = 'income'), 0) AS DECIMAL(38,4)) AS income_usd,
       CAST(coalesce(sum(f.amount_rub) FILTER (WHERE f.kind = 'income'), 0) AS DECIMAL(38,4)) AS income_rub,
       CAST(coalesce(sum(f.amount_rub) FILTER (WHERE f.kind = 'fx_gain'), 0) AS DECIMAL(38,4)) AS gain_rub
FROM facts f JOIN rated r USING (natural_key)
GROUP BY 1
"""


STREAM_RATE_DOCUMENTS_SQL = INCOME_CHAIN + """
SELECT date_id, day, rate FROM daily
"""

STREAM_INCOME_BATCHES_SQL = INCOME_CHAIN + """
SELECT natural_key, batch_id, end_batch_id, version_key FROM history
"""

TOP_TAXPAYERS_BY_INCOME_SQL = INCOME_CHAIN + r"""
, yearly AS (
  SELECT taxpayer_id, CAST(date_id // 10000 AS INTEGER) AS year, CAST(sum(amount_rub) AS DECIMAL(38,4)) AS total_rub
  FROM facts GROUP BY ALL
), ranked_years AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_rub DESC, taxpayer_id) AS INTEGER) AS rank, taxpayer_id, total_rub
  FROM yearly
)
SELECT r.year, r.rank, r.taxpayer_id, trim(regexp_replace(t.full_name, '\s+', ' ', 'g')) AS full_name, r.total_rub
FROM ranked_years r LEFT JOIN taxpayers t USING (taxpayer_id)
WHERE r.rank <= 10
"""

ACCOUNT_INCOME_TOTALS_SQL = INCOME_CHAIN + """
SELECT b.account_id, CAST(f.date_id // 10000 AS INTEGER) AS year, any_value(upper(trim(a.currency))) AS currency,
       count(*) AS receipts, CAST(sum(k.income_usd) AS DECIMAL(38,4)) AS income_usd, CAST(sum(f.amount_rub) AS DECIMAL(38,4)) AS income_rub
FROM facts f
JOIN keyed k ON k.natural_key = f.natural_key AND k.batch_id = 6
JOIN income_book b ON b.entry_id = k.entry_id
LEFT JOIN accounts a ON a.account_id = b.account_id
WHERE f.kind = 'income'
GROUP BY b.account_id, CAST(f.date_id // 10000 AS INTEGER)
"""

RATE_DOCUMENT_ERRORS_SQL = INCOME_CHAIN + r"""
, all_docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, batch_id, upper(trim(currency)) AS currency, url, status, fetched_at, body,
         regexp_extract(body, '^\s*<\?xml[^>]*\?>\s*<([A-Za-z_][A-Za-z0-9_]*)', 1) AS root
  FROM rate_documents
), judged AS (
  SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                 WHEN status <> 200 THEN 'http_error'
                 WHEN body IS NULL OR root = '' OR NOT suffix(rtrim(body), '</' || root || '>') THEN 'malformed' END AS reason
  FROM all_docs
)
SELECT j.doc_id, j.batch_id, j.currency, j.url, j.reason,
       EXISTS (SELECT 1 FROM judged g WHERE g.url = j.url AND g.reason IS NULL AND g.fetched_at > j.fetched_at) AS recovered
FROM judged j WHERE j.reason IS NOT NULL
"""

GAPS_CHAIN = EARLIER_CHAIN + """
, receipt_days AS (
  SELECT CAST(receipt_date AS DATE) AS d FROM income_book
  WHERE batch_id = 6 AND CAST(receipt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
), wanted AS (
  SELECT CAST(d AS DATE) AS day
  FROM range((SELECT min(d) FROM receipt_days), (SELECT max(d) FROM receipt_days) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), missing AS (
  SELECT day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id FROM wanted WHERE day NOT IN (SELECT day FROM daily)
), islands AS (
  SELECT CAST(row_number() OVER (ORDER BY min(day)) AS INTEGER) AS island_no, min(day) AS start_day, max(day) AS end_day,
         CAST(count(*) AS INTEGER) AS days
  FROM (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM missing)
  GROUP BY grp
), widened AS (
  SELECT CAST(date_trunc('month', start_day) AS DATE) AS s, CAST(date_trunc('month', end_day) + INTERVAL 1 MONTH AS DATE) AS e FROM islands
), flagged AS (
  SELECT s, e, CASE WHEN max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s THEN 0 ELSE 1 END AS new_period
  FROM widened
), periods AS (
  SELECT min(s) AS period_start, max(e) AS period_end
  FROM (SELECT s, e, sum(new_period) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM flagged)
  GROUP BY grp
)
"""

MISSING_RATE_DAYS_SQL = GAPS_CHAIN + """
SELECT day, date_id FROM missing
"""

RATE_GAP_ISLANDS_SQL = GAPS_CHAIN + """
SELECT island_no, start_day, end_day, days FROM islands
"""

FETCH_MONTH_PERIODS_SQL = GAPS_CHAIN + """
SELECT period_start, period_end, CAST(strftime(period_start, '%Y%m%d') AS INTEGER) AS date_id_start,
       CAST(strftime(period_end, '%Y%m%d') AS INTEGER) AS date_id_end
FROM periods
"""

RATE_REQUEST_WINDOWS_SQL = GAPS_CHAIN + """
, today AS (SELECT strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS t FROM batches WHERE batch_id = 6),
w AS (
  SELECT p.period_start, k.k, CAST(p.period_start + CAST(55 * k.k AS INTEGER) AS DATE) AS date_from, least(p.period_end, (SELECT t FROM today)) AS last_day
  FROM periods p, LATERAL (SELECT unnest(range(0, CAST((least(p.period_end, (SELECT t FROM today)) - p.period_start) // 55 + 1 AS BIGINT))) AS k) k
)
SELECT period_start, CAST(k + 1 AS INTEGER) AS window_no, date_from, least(CAST(date_from + 54 AS DATE), last_day) AS date_to,
       'https://rates.example.test/api/v2/dynamic?date_from=' || strftime(date_from, '%d.%m.%Y') || '&date_to='
       || strftime(least(CAST(date_from + 54 AS DATE), last_day), '%d.%m.%Y') || '&cur=USD' AS url
FROM w
"""

DAYS_IN_PERIODS_SQL = GAPS_CHAIN + """
SELECT CAST(d AS DATE) AS day, CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_id, p.period_start
FROM periods p, range(p.period_start, p.period_end, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
"""


def income_sql() -> dict[str, str]:
    """Statements keyed by the job whose result they state."""
    return {
        "parse_rate_quotes": PARSE_RATE_QUOTES_SQL,
        "quote_intervals": QUOTE_INTERVALS_SQL,
        "refresh_daily_rates": REFRESH_DAILY_RATES_SQL,
        "rate_monthly_summary": RATE_MONTHLY_SUMMARY_SQL,
        "rate_daily_changes": RATE_DAILY_CHANGES_SQL,
        "quote_conflicts": QUOTE_CONFLICTS_SQL,
        "daily_rates_extend_last": DAILY_RATES_EXTEND_LAST_SQL,
        "stage_income_snapshot": STAGE_INCOME_SNAPSHOT_SQL,
        "merge_income_history": MERGE_INCOME_HISTORY_SQL,
        "history_as_of_batch": HISTORY_AS_OF_BATCH_SQL,
        "income_change_log": INCOME_CHANGE_LOG_SQL,
        "late_receipts": LATE_RECEIPTS_SQL,
        "dropped_receipts": DROPPED_RECEIPTS_SQL,
        "build_income_facts": BUILD_INCOME_FACTS_SQL,
        "quarterly_income": QUARTERLY_INCOME_SQL,
        "yearly_income": YEARLY_INCOME_SQL,
        "monthly_income_totals": MONTHLY_INCOME_TOTALS_SQL,
        "fx_gain_details": FX_GAIN_DETAILS_SQL,
        "ledger_rate_deviation": LEDGER_RATE_DEVIATION_SQL,
        "full_income_load": QUARTERLY_INCOME_SQL,
        "quarterly_income_by_sale_day": QUARTERLY_INCOME_BY_SALE_DAY_SQL,
        "quarterly_income_restatements": QUARTERLY_INCOME_RESTATEMENTS_SQL,
        "rate_nominal_normalised": RATE_NOMINAL_NORMALISED_SQL,
        "stream_rate_documents": STREAM_RATE_DOCUMENTS_SQL,
        "stream_income_batches": STREAM_INCOME_BATCHES_SQL,
        "top_taxpayers_by_income": TOP_TAXPAYERS_BY_INCOME_SQL,
        "account_income_totals": ACCOUNT_INCOME_TOTALS_SQL,
        "rate_document_errors": RATE_DOCUMENT_ERRORS_SQL,
        "missing_rate_days": MISSING_RATE_DAYS_SQL,
        "rate_gap_islands": RATE_GAP_ISLANDS_SQL,
        "fetch_month_periods": FETCH_MONTH_PERIODS_SQL,
        "rate_request_windows": RATE_REQUEST_WINDOWS_SQL,
        "days_in_periods": DAYS_IN_PERIODS_SQL,
    }
