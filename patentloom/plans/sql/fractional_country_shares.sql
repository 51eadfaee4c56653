WITH credits AS (
    SELECT year, country, 1 / count(*) OVER (PARTITION BY patent_id) AS credit FROM links WHERE year IS NOT NULL
), totals AS (
    SELECT year, country, count(*) AS n, sum(credit) AS fractional_patents FROM credits GROUP BY ALL
)
SELECT year, country, n AS links, fractional_patents,
       n / sum(n) OVER (PARTITION BY year) * 100 AS link_share_pct,
       fractional_patents / sum(fractional_patents) OVER (PARTITION BY year) * 100 AS fractional_share_pct
FROM totals
