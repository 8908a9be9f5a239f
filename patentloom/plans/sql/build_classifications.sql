SELECT patent_id, mainclass_id, subclass_id FROM classifications
