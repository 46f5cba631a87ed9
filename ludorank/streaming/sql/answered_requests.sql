SELECT request_id, user_id, item_id, prediction FROM ({{request_outcomes}}) WHERE outcome = 'ok'
