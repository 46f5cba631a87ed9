SELECT * FROM ({{stored_user_ids}}) SEMI JOIN score_requests USING (user_name)
