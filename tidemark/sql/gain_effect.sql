-- Effect size of the rounded accuracy gain with its verbal band.
WITH d AS (SELECT round(new - base, 12) AS d FROM paired_metrics WHERE metric = 'accuracy'),
g AS (SELECT count(d) AS n,
             CASE WHEN count(d) >= 2 AND stddev_samp(d) > 0 THEN avg(d) / stddev_samp(d) END AS d_value FROM d)
SELECT n, d_value,
       CASE WHEN abs(d_value) < 0.2 THEN 'Small effect' WHEN abs(d_value) < 0.5 THEN 'Small to medium effect'
            WHEN abs(d_value) < 0.8 THEN 'Medium to large effect' WHEN d_value IS NOT NULL THEN 'Large effect' END AS effect
FROM g
