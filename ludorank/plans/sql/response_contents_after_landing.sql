SELECT url, status, body FROM ({{responses_after_landing}})
