SELECT record_id, ts, area, city, user_id, ad_id FROM ($accepted_clicks)
