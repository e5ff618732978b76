SELECT DISTINCT * FROM api_pages
