WITH sized AS (SELECT *, count(*) OVER (PARTITION BY mainclass_id) AS size FROM patent_classes)
SELECT a.mainclass_id AS class_a, b.mainclass_id AS class_b, count(*) AS shared_patents,
    count(*) * (SELECT count(DISTINCT patent_id) FROM patent_classes) / (a.size * b.size) AS lift
FROM sized AS a JOIN sized AS b ON a.patent_id = b.patent_id AND a.mainclass_id < b.mainclass_id
GROUP BY a.mainclass_id, b.mainclass_id, a.size, b.size
