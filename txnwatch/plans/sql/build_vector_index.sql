-- Size of the stored index.
SELECT count(*) AS chunk_count, count(DISTINCT source_doc) AS source_count, CAST(min(len(embedding)) AS INTEGER) AS dimension
FROM chunk_vectors
