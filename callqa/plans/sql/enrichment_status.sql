-- Silver and gold counts and usable transcripts awaiting enrichment.
SELECT (SELECT count(*) FROM speech_transcripts) AS silver_count,
       (SELECT count(*) FROM enriched_calls) AS gold_count,
       p AS pending_count,
       CASE WHEN p = 0 THEN 'up_to_date' ELSE 'pending_enrichment' END AS status
FROM (SELECT count(DISTINCT file_path) AS p FROM speech_transcripts
      WHERE length(regexp_replace(transcription, '^\s+|\s+$', '', 'g')) > 10
        AND file_path NOT IN (SELECT file_path FROM enriched_calls WHERE file_path IS NOT NULL)) x
