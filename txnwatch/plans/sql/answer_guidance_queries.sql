-- The five nearest stored chunks to every analyst question by squared Euclidean distance.
WITH d AS (
    SELECT q.query_id, c.chunk_id, c.text, c.source_doc,
           list_sum(list_transform(list_zip(q.embedding, c.embedding),
                    lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ^ 2)) AS distance
    FROM guidance_queries q, chunk_vectors c
    WHERE q.embedding IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM d)
SELECT query_id, CAST(rank AS INTEGER) AS rank, chunk_id, text, source_doc, distance FROM ranked WHERE rank <= 5
