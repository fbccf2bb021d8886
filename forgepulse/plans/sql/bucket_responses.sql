SELECT url, fetched_at, strlen(body) AS body_bytes
FROM api_responses
