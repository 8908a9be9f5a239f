SELECT patent_id,
    (SELECT count(*) FROM edges WHERE citing = this.patent_id) AS cites_made,
    (SELECT count(*) FROM edges WHERE cited = this.patent_id) AS cites_received,
    (
        SELECT count(DISTINCT citations.patent_id) FROM citations
        WHERE citation_patent_id = this.patent_id AND citations.patent_id <> citation_patent_id
            AND category = 'cited by examiner'
    ) AS examiner_cites,
    (
        SELECT count(*) FROM edges JOIN patents AS later ON later.patent_id = citing
        WHERE cited = this.patent_id AND later.year - this.year BETWEEN 0 AND 5
    ) AS early_cites
FROM patents AS this
