-- Ledger without reversed entries, their reversals and duplicate postings.
WITH rev AS (SELECT DISTINCT reverses_entry_id AS id FROM expense_ledger WHERE reverses_entry_id IS NOT NULL),
lc AS (SELECT min(entry_id) AS entry_id, period, account, region, channel, brand, amount
       FROM expense_ledger
       WHERE reverses_entry_id IS NULL AND entry_id NOT IN (SELECT id FROM rev)
       GROUP BY period, cost_center, account, region, channel, brand, amount, memo)
SELECT * FROM lc
