WITH metered AS (
    SELECT
        call_id,
        arg_max(model, seq) FILTER (model <> '') AS model,
        coalesce(arg_max(input_tokens, seq) FILTER (input_tokens <> 0), 0) AS in_tok,
        coalesce(arg_max(output_tokens, seq) FILTER (output_tokens <> 0), 0) AS out_tok
    FROM reply_chunks
    GROUP BY call_id
), texts AS (
    SELECT call_id, coalesce(string_agg(content, '' ORDER BY seq), '') AS reply_text
    FROM (SELECT DISTINCT call_id, seq, content FROM reply_chunks)
    GROUP BY call_id
)
SELECT * FROM texts JOIN metered USING (call_id)
