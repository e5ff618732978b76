-- Each call once, with its outcome and, if that is ok, its prediction.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS reply FROM name_calls
),
classified AS (
    SELECT *,
        CASE
            WHEN status_code = 200
                AND list_has_all(json_keys(reply), ['likelyGender', 'score', 'probabilityCalibrated']) THEN 'ok'
            WHEN status_code = 200 THEN 'bad_reply'
            WHEN status_code = 429 THEN 'rate_limited'
            WHEN status_code IS NOT NULL THEN 'http_error'
            WHEN error_kind = 'timeout' THEN 'timeout'
            ELSE 'request_error'
        END AS outcome
    FROM parsed
)
SELECT * EXCLUDE (reply),
    CASE WHEN outcome = 'ok' THEN reply ->> '$.likelyGender' END AS predicted_gender,
    CASE WHEN outcome = 'ok' THEN TRY_CAST(reply ->> '$.score' AS DOUBLE) END AS predicted_gender_score,
    CASE WHEN outcome = 'ok' THEN TRY_CAST(reply ->> '$.probabilityCalibrated' AS DOUBLE) END
        AS predicted_gender_probability
FROM classified
