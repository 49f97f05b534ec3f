-- One-sided sign test of sentiment over baseline accuracy (binomial upper tail when wins exceed losses).
WITH d AS (SELECT round(new - base, 12) AS d FROM paired_metrics WHERE metric = 'accuracy' AND new IS NOT NULL AND base IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE d > 0) AS wins, count(*) FILTER (WHERE d < 0) AS losses,
             count(*) FILTER (WHERE d = 0) AS ties FROM d),
p AS (
  SELECT wins, losses, ties,
         CASE WHEN wins > losses THEN
           (SELECT sum(exp(lgamma(wins + losses + 1) - lgamma(k + 1) - lgamma(wins + losses - k + 1)
                           - (wins + losses) * ln(2)))
            FROM range(wins, wins + losses + 1) t(k)) END AS p_value
  FROM c)
SELECT wins, losses, ties, p_value, p_value < 0.05 AS significant FROM p
