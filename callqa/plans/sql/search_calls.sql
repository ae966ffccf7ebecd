-- Exact top five gold transcripts per saved question by cosine similarity.
WITH c AS (
  SELECT source_key AS file_path, embedding FROM (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY embedded_at DESC, embedding_id DESC) AS rn
    FROM embedding_cache
    WHERE source_kind = 'transcript' AND embedding IS NOT NULL AND len(embedding) = 32) x
  WHERE rn = 1 AND source_key IN (SELECT file_path FROM enriched_calls WHERE file_path IS NOT NULL)
), q AS (
  SELECT source_key AS question_key, embedding FROM embedding_cache
  WHERE source_kind = 'question' AND embedding IS NOT NULL AND len(embedding) = 32
), pairs AS (
  SELECT q.question_key, c.file_path,
         list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[]))
         / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])))
            * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])))) AS similarity
  FROM q CROSS JOIN c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_key ORDER BY similarity DESC, file_path) AS rank FROM pairs
), qa AS (
  SELECT file_path, agent_id, call_category, sentiment, overall_qa_score, requires_human_review FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY evaluated_at DESC, agent_id DESC, call_category DESC,
                                 sentiment DESC, overall_qa_score DESC, requires_human_review DESC) AS rn
    FROM enriched_calls) g WHERE rn = 1
)
SELECT r.question_key, CAST(r.rank AS INTEGER) AS rank, r.file_path, r.similarity,
       qa.agent_id, qa.call_category, qa.sentiment, qa.overall_qa_score, qa.requires_human_review
FROM ranked r LEFT JOIN qa USING (file_path)
WHERE r.rank <= 5
