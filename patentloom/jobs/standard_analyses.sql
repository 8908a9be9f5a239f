-- The seven standard analyses in Spark SQL. Each gives the same rows as the function of its name.
-- Patents are counted on the bridge first; names are joined to the much smaller counts.

-- top_inventors
SELECT inventor_id, name AS inventor, country, total_patents
FROM (SELECT inventor_id, count(DISTINCT patent_id) AS total_patents FROM patent_links GROUP BY inventor_id)
JOIN inventors USING (inventor_id)
ORDER BY total_patents DESC, inventor_id
LIMIT 15;

-- top_companies
SELECT company_id, name AS company, country, type, total_patents
FROM (SELECT company_id, count(DISTINCT patent_id) AS total_patents FROM patent_links GROUP BY company_id)
JOIN companies USING (company_id)
ORDER BY total_patents DESC, company_id
LIMIT 15;

-- top_countries
WITH credits AS (SELECT DISTINCT patent_id, inventor_id FROM patent_links),
leaders AS (
    SELECT country, count(DISTINCT patent_id) AS total_patents, count(DISTINCT inventor_id) AS total_inventors
    FROM credits JOIN inventors USING (inventor_id)
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT *, round(100D * total_patents / (SELECT count(DISTINCT patent_id) FROM credits), 4) AS share_pct
FROM leaders
ORDER BY total_patents DESC, country
LIMIT 20;

-- yearly_change
SELECT *, total_patents - lag(total_patents) OVER (ORDER BY year) AS yoy_change
FROM (SELECT year, count(*) AS total_patents FROM patents WHERE year BETWEEN 1990 AND 2024 GROUP BY year)
ORDER BY year;

-- patent_details
SELECT patent_id, title, year, filing_date, inventor, inventor_country, company, company_country
FROM patent_links
JOIN (SELECT company_id, name AS company, country AS company_country FROM companies) USING (company_id)
JOIN (SELECT inventor_id, name AS inventor, country AS inventor_country FROM inventors) USING (inventor_id)
JOIN (SELECT * FROM patents WHERE year IS NOT NULL) USING (patent_id)
ORDER BY year DESC, patent_id, inventor_id, company_id
LIMIT 50;

-- top_company_per_country
WITH leaders AS (
    SELECT country, min_by(struct(company_id, name, total_patents), struct(-total_patents, company_id)) AS leader
    FROM (SELECT company_id, count(DISTINCT patent_id) AS total_patents FROM patent_links GROUP BY company_id)
    JOIN companies USING (company_id)
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, leader.company_id, leader.name AS company, leader.total_patents
FROM leaders
ORDER BY total_patents DESC, country
LIMIT 20;

-- inventor_ranking; a rank depends only on the rows above it, so only the leaders are ranked.
WITH eligible AS (
    SELECT inventor_id, name AS inventor, country, total_patents
    FROM (SELECT inventor_id, count(DISTINCT patent_id) AS total_patents FROM patent_links GROUP BY inventor_id)
    JOIN inventors USING (inventor_id)
    WHERE country IS NOT NULL
)
SELECT
    *,
    bigint(rank() OVER (ORDER BY total_patents DESC)) AS global_rank,
    bigint(rank() OVER (PARTITION BY country ORDER BY total_patents DESC)) AS rank_in_country,
    round(100D * total_patents / (SELECT sum(total_patents) FROM eligible), 4) AS pct_of_all_patents
FROM (SELECT * FROM eligible ORDER BY total_patents DESC, inventor_id LIMIT 30)
ORDER BY total_patents DESC, inventor_id;
