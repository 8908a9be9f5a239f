SELECT patent_id, citation_patent_id, category FROM citations
