SELECT page_id, pos, verdict,
    CASE WHEN verdict = 'loaded' THEN email END AS email,
    CASE WHEN verdict = 'loaded' THEN predicted_gender END AS predicted_gender
FROM judged_records
UNION ALL
SELECT page_id, -1, outcome, NULL, NULL FROM decoded_pages WHERE outcome <> 'ok'
