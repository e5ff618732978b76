WITH people AS (SELECT * FROM published_people)
SELECT * FROM five_reports
