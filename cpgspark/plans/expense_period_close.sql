-- Per period and account: the amount at the period's close, the amount now, and entries posted late.
WITH e AS (SELECT *, last_day(period) AS close_date,
                  (SELECT min(r.posting_date) FROM expense_ledger r WHERE r.reverses_entry_id = l.entry_id) AS reversed_on
           FROM expense_ledger l),
at_present AS (SELECT DISTINCT period, cost_center, account, region, channel, brand, amount, memo FROM e
        WHERE reverses_entry_id IS NULL AND reversed_on IS NULL),
at_close AS (SELECT DISTINCT period, cost_center, account, region, channel, brand, amount, memo FROM e
         WHERE reverses_entry_id IS NULL AND posting_date <= close_date AND (reversed_on IS NULL OR reversed_on > close_date)),
keys AS (SELECT CAST(date_trunc('month', period) AS DATE) AS period, account, 0 AS closed, 0 AS current,
                CASE WHEN posting_date > close_date THEN 1 ELSE 0 END AS late FROM e
         UNION ALL SELECT CAST(date_trunc('month', period) AS DATE), account, amount, 0, 0 FROM at_close
         UNION ALL SELECT CAST(date_trunc('month', period) AS DATE), account, 0, amount, 0 FROM at_present)
SELECT period, account, coalesce(sum(closed), 0) AS closed, coalesce(sum(current), 0) AS current,
       coalesce(sum(current), 0) - coalesce(sum(closed), 0) AS restated, CAST(sum(late) AS BIGINT) AS late_entries
FROM keys GROUP BY ALL
