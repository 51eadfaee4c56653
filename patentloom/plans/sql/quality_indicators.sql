WITH edges AS (
    SELECT DISTINCT patent_id AS citer, citation_patent_id AS cited FROM g_us_patent_citation
    WHERE citer NOT IN (FROM missing_markers) AND cited NOT IN (FROM missing_markers) AND citer <> cited
), sharing AS (
    SELECT direct.cited AS patent_id, count(DISTINCT direct.citer) AS sharers
    FROM edges direct
    JOIN edges onward ON onward.citer = direct.cited
    JOIN edges shortcut ON shortcut.citer = direct.citer AND shortcut.cited = onward.cited
    GROUP BY ALL
), neighbours AS (
    SELECT cited AS subject, citer AS patent_id, true AS citing FROM edges UNION ALL SELECT citer, cited, false FROM edges
), breadth AS (
    SELECT subject, citing, 1 - sum(n * n) / (sum(n) * sum(n)) AS diversity
    FROM (SELECT subject, citing, cpc_subclass, count(*) AS n FROM neighbours JOIN cpc_detail USING (patent_id) GROUP BY ALL)
    GROUP BY ALL
), counted AS (
    SELECT own.patent_id, own.year, count(citer) AS citer_count,
           (SELECT count(*) FROM edges outgoing WHERE outgoing.citer = own.patent_id) AS reference_count,
           if(own.year IS NULL, NULL, count(*) FILTER (other.year - own.year BETWEEN 0 AND 5)) AS early_citers
    FROM patents own LEFT JOIN edges ON cited = own.patent_id LEFT JOIN patents other ON other.patent_id = citer
    GROUP BY own.patent_id, own.year
)
SELECT patent_id, year, citer_count, reference_count, early_citers,
       early_citers / nullif(avg(early_citers) OVER (PARTITION BY year), 0) AS cohort_score,
       (SELECT diversity FROM breadth WHERE subject = counted.patent_id AND citing) AS generality,
       (SELECT diversity FROM breadth WHERE subject = counted.patent_id AND NOT citing) AS originality,
       if(citer_count > 0 AND reference_count > 0, (citer_count - 2 * coalesce(sharers, 0)) / citer_count, NULL) AS disruption
FROM counted LEFT JOIN sharing USING (patent_id)
