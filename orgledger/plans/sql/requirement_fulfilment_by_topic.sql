SELECT topic, count(*) AS answers, count(*) FILTER (WHERE met) AS met, count(*) FILTER (WHERE documented) AS documented,
       count(*) FILTER (WHERE met AND documented) AS met_and_documented,
       (count(*) FILTER (WHERE met)) / count(*) AS met_share
FROM criterion_answers a
WHERE active AND topic IS NOT NULL AND doc_id IN (SELECT doc_id FROM compliance_docs WHERE active)
GROUP BY topic
