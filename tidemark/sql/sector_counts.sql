-- Distinct non-NULL sectors among compared symbols and their symbol counts.
SELECT sector, count(*) AS symbols FROM comparison WHERE sector IS NOT NULL GROUP BY sector
