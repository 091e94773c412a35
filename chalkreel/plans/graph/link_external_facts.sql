SELECT DISTINCT same.s AS channel, same.o AS entity, fact.graph AS source, fact.* EXCLUDE (graph, s)
FROM triples same JOIN triples fact ON fact.s = same.o AND fact.graph != 'local'
WHERE same.graph = 'local' AND same.p = 'http://vocab.example/owl#sameAs' AND same.o_is_iri
