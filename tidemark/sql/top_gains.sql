-- The five largest and five smallest accuracy gains (12-decimal comparison, ties to smaller symbol).
WITH r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(acc_diff, 12) DESC, symbol) AS INTEGER) AS b,
            CAST(row_number() OVER (ORDER BY round(acc_diff, 12), symbol) AS INTEGER) AS w
  FROM comparison WHERE acc_diff IS NOT NULL)
SELECT 'best' AS list, b AS position, symbol, sector, baseline_acc, sentiment_acc, acc_diff, sentiment_f1 FROM r WHERE b <= 5
UNION ALL
SELECT 'worst', w, symbol, sector, baseline_acc, sentiment_acc, acc_diff, sentiment_f1 FROM r WHERE w <= 5
