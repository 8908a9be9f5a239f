-- The loaded tables and the relations derived from them, as common table expressions over the raw views.
rules AS (
    SELECT
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens,
        array_to_string(
            [chr(code::INTEGER) FOR code IN range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288]],
            ''
        ) AS white_space
),
raw_cells AS NOT MATERIALIZED (
    SELECT 'locations' AS kind, 0 AS delivery, * FROM raw_locations
    UNION ALL BY NAME SELECT 'applications' AS kind, 0 AS delivery, * FROM raw_applications
    UNION ALL BY NAME SELECT 'patents' AS kind, 0 AS delivery, * FROM raw_patents
    UNION ALL BY NAME SELECT 'inventors' AS kind, 0 AS delivery, * FROM raw_inventors
    UNION ALL BY NAME SELECT 'assignees' AS kind, 0 AS delivery, * FROM raw_assignees
    UNION ALL BY NAME SELECT 'classes' AS kind, 0 AS delivery, * FROM raw_classes
    UNION ALL BY NAME SELECT 'patents' AS kind, 1 AS delivery, * FROM delta_patents
    UNION ALL BY NAME SELECT 'inventors' AS kind, 1 AS delivery, * FROM delta_inventors
    UNION ALL BY NAME SELECT 'assignees' AS kind, 1 AS delivery, * FROM delta_assignees
),
clean_cells AS NOT MATERIALIZED (
    SELECT kind, delivery, file_pos,
        CASE WHEN NOT list_contains(tokens, COLUMNS('_id$|_date$|_title$|_type$|^disambig_'))
            THEN trim(COLUMNS('_id$|_date$|_title$|_type$|^disambig_'), white_space) END
    FROM raw_cells, rules
),
dated_cells AS NOT MATERIALIZED (
    SELECT *,
        coalesce(patent_date, filing_date) AS date_text,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND try_cast(date_text AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
            THEN try_cast(date_text AS DATE) END AS valid_date
    FROM clean_cells
),
location_rows AS (
    SELECT file_pos, location_id, disambig_city AS city, disambig_state AS state, disambig_country AS country
    FROM clean_cells WHERE kind = 'locations'
),
application_rows AS (
    SELECT file_pos, patent_id, valid_date AS filing_date FROM dated_cells WHERE kind = 'applications'
),
-- The all_ relations span both deliveries.
all_patent_rows AS (
    SELECT delivery, file_pos, patent_id, patent_title AS title, valid_date AS grant_date
    FROM dated_cells WHERE kind = 'patents'
),
all_inventor_rows AS (
    SELECT delivery, file_pos, patent_id, inventor_id, location_id,
        trim(concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last), white_space) AS name
    FROM clean_cells, rules WHERE kind = 'inventors'
),
all_assignee_rows AS (
    SELECT delivery, file_pos, patent_id, assignee_id AS company_id, assignee_type AS type, location_id,
        CASE WHEN disambig_assignee_organization <> '' THEN disambig_assignee_organization
            ELSE trim(
                concat(disambig_assignee_individual_name_first, ' ', disambig_assignee_individual_name_last),
                white_space
            ) END AS name
    FROM clean_cells, rules WHERE kind = 'assignees'
),
patent_rows AS (SELECT * FROM all_patent_rows WHERE delivery = 0),
inventor_rows AS (SELECT * FROM all_inventor_rows WHERE delivery = 0),
assignee_rows AS (SELECT * FROM all_assignee_rows WHERE delivery = 0),
class_rows AS (
    SELECT file_pos, patent_id, uspc_mainclass_id AS mainclass_id, uspc_subclass_id AS subclass_id
    FROM clean_cells WHERE kind = 'classes'
),
locations AS (
    SELECT location_id, city, state, country FROM location_rows WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY file_pos DESC) = 1
),
all_patents AS (
    SELECT patent_id, title, filing_date, grant_date, year(grant_date)::INTEGER AS year, delivery
    FROM all_patent_rows
    LEFT JOIN (SELECT patent_id, min(filing_date) AS filing_date FROM application_rows GROUP BY ALL) USING (patent_id)
    WHERE patent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY delivery, file_pos) = 1
),
all_inventors AS (
    SELECT inventor_id, name, city, state, country, delivery
    FROM all_inventor_rows LEFT JOIN locations USING (location_id)
    WHERE inventor_id IS NOT NULL AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY delivery, file_pos) = 1
),
all_companies AS (
    SELECT company_id, name, type, city, state, country, delivery
    FROM all_assignee_rows LEFT JOIN locations USING (location_id)
    WHERE company_id IS NOT NULL AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY delivery, file_pos) = 1
),
patents AS (SELECT * EXCLUDE (delivery) FROM all_patents WHERE delivery = 0),
inventors AS (SELECT * EXCLUDE (delivery) FROM all_inventors WHERE delivery = 0),
companies AS (SELECT * EXCLUDE (delivery) FROM all_companies WHERE delivery = 0),
patent_links AS (
    SELECT patent_id, inventor_id, company_id
    FROM inventor_rows
    LEFT JOIN (SELECT DISTINCT patent_id, company_id FROM assignee_rows WHERE company_id IS NOT NULL) USING (patent_id)
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
),
classifications AS (SELECT patent_id, mainclass_id, subclass_id FROM class_rows),
citations (patent_id, citation_patent_id, category) AS (
    SELECT CASE WHEN NOT list_contains(tokens, COLUMNS('patent_id$|_category$'))
        THEN COLUMNS('patent_id$|_category$') END
    FROM raw_citations, rules
),
lead_classes AS (
    SELECT patent_id, arg_min(mainclass_id, file_pos) AS lead_class
    FROM class_rows WHERE patent_id IS NOT NULL AND mainclass_id IS NOT NULL GROUP BY ALL
),
patent_classes AS (
    SELECT DISTINCT patent_id, mainclass_id FROM class_rows WHERE patent_id IS NOT NULL AND mainclass_id IS NOT NULL
),
patent_inventors AS (SELECT DISTINCT patent_id, inventor_id FROM patent_links),
patent_owners AS (SELECT DISTINCT patent_id, company_id FROM patent_links WHERE company_id IS NOT NULL),
edges AS (SELECT DISTINCT patent_id AS citing, citation_patent_id AS cited FROM citations WHERE citing <> cited),
split_records AS (
    SELECT file_pos, file_name,
        regexp_full_match(record_text, ' *') AS is_blank,
        NOT regexp_full_match(record_text || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*)?\t)*') AS is_broken,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
        ] AS fields,
        [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS cells
    FROM tsv_records, rules
),
-- The rankings that several results cut short, each numbered by position.
ranked_inventors AS (
    SELECT inventor_id, name AS inventor, country, count(*) AS total_patents,
        row_number() OVER (ORDER BY count(*) DESC, inventor_id) AS position
    FROM patent_inventors JOIN inventors USING (inventor_id) GROUP BY inventor_id, name, country
),
ranked_placed_inventors AS (
    SELECT inventor_id, inventor, country, total_patents,
        rank() OVER (ORDER BY total_patents DESC) AS global_rank,
        rank() OVER (PARTITION BY country ORDER BY total_patents DESC) AS rank_in_country,
        100 * total_patents / sum(total_patents) OVER () AS pct_of_all_patents,
        row_number() OVER (ORDER BY total_patents DESC, inventor_id) AS position
    FROM ranked_inventors WHERE country IS NOT NULL
),
ranked_companies AS (
    SELECT company_id, name AS company, country, type, count(*) AS total_patents,
        row_number() OVER (ORDER BY count(*) DESC, company_id) AS position
    FROM patent_owners JOIN companies USING (company_id) GROUP BY company_id, name, country, type
),
ranked_champions AS (
    SELECT country, company_id, company, total_patents,
        row_number() OVER (ORDER BY total_patents DESC, country) AS position
    FROM (SELECT DISTINCT ON (country) * FROM ranked_companies WHERE country IS NOT NULL ORDER BY country, position)
),
ranked_countries AS (
    SELECT country, count(DISTINCT patent_id) AS total_patents, count(DISTINCT inventor_id) AS total_inventors,
        100 * count(DISTINCT patent_id) / any_value(linked) AS share_pct,
        row_number() OVER (ORDER BY count(DISTINCT patent_id) DESC, country) AS position
    FROM (SELECT *, count(DISTINCT patent_id) OVER () AS linked FROM patent_inventors)
    JOIN inventors USING (inventor_id)
    WHERE country IS NOT NULL GROUP BY country
),
ranked_categories AS (
    SELECT mainclass_id, count(DISTINCT patent_id) AS patents,
        row_number() OVER (ORDER BY count(DISTINCT patent_id) DESC, mainclass_id) AS position
    FROM class_rows WHERE mainclass_id IS NOT NULL GROUP BY mainclass_id
),
ranked_details AS (
    SELECT patent_id, title, year, filing_date,
        inventor_id, inventors.name AS inventor, inventors.country AS inventor_country,
        company_id, companies.name AS company, companies.country AS company_country,
        row_number() OVER (ORDER BY year DESC, patent_id, inventor_id, company_id) AS position
    FROM patent_links JOIN patents USING (patent_id)
    JOIN inventors USING (inventor_id) JOIN companies USING (company_id)
    WHERE year IS NOT NULL
),
report_years AS (
    SELECT year, count(*) AS total_patents, row_number() OVER (ORDER BY year) AS position
    FROM patents WHERE year >= 1990 AND year <= 2024 GROUP BY year
)
