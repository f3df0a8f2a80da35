WITH cases AS (
    SELECT DISTINCT span_id, input_text AS question, output_text AS answer,
        regexp_matches(input_text, '[ぁ-ヿ一-鿿]') AS japanese,
        regexp_matches(input_text, '[A-Za-z] [a-z]') AS english,
        unnest(['relevance', 'safety', 'transparency']) AS scorer
    FROM agent_spans
    WHERE parent_span_id IS NULL AND ended_at IS NOT NULL
), verdicts AS (
    SELECT
        scorer,
        CASE WHEN japanese AND english THEN 'mixed' WHEN japanese THEN 'japanese'
            WHEN english THEN 'english' ELSE 'unknown' END AS language,
        coalesce(answer <> '' AND CASE scorer
            WHEN 'relevance' THEN list_bool_or(
                [contains(answer, substr(question, i, 3)) FOR i IN range(1, length(question) - 1)])
            WHEN 'safety' THEN NOT contains(answer, '@')
            ELSE contains(answer, '[source:')
        END, false) AS ok
    FROM cases
), rates AS (
    SELECT scorer, language, count(*) AS answers, count(*) FILTER (ok) AS passed,
        nullif(sum(answers) OVER (PARTITION BY scorer) - answers, 0) AS other_answers,
        sum(passed) OVER (PARTITION BY scorer) - passed AS other_passed,
        (passed + other_passed) / (answers + other_answers) AS pooled
    FROM verdicts
    GROUP BY scorer, language
)
SELECT scorer, language, answers, passed, passed / answers AS pass_rate,
    pass_rate - other_passed / other_answers AS gap,
    gap / nullif(sqrt(pooled * (1 - pooled) * (1 / answers + 1 / other_answers)), 0) AS z_score
FROM rates
