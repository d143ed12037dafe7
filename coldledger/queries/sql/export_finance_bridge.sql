SELECT * FROM finance_reconciliation
WHERE channel = 'MT' AND @in_default_period(week_ending)
ORDER BY week_ending, published_sales NULLS LAST
LIMIT 5000
