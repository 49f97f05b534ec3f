-- Per metric: paired symbols where sentiment is higher, lower or equal (12 decimals).
SELECT metric, count(*) AS pairs,
       count(*) FILTER (WHERE round(new - base, 12) > 0) AS higher,
       count(*) FILTER (WHERE round(new - base, 12) < 0) AS lower,
       count(*) FILTER (WHERE round(new - base, 12) = 0) AS equal,
       (count(*) FILTER (WHERE round(new - base, 12) > 0)) / count(*) AS higher_share,
       (count(*) FILTER (WHERE round(new - base, 12) < 0)) / count(*) AS lower_share,
       (count(*) FILTER (WHERE round(new - base, 12) = 0)) / count(*) AS equal_share
FROM paired_metrics GROUP BY metric
