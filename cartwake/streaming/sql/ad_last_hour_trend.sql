WITH clicks AS ($parsed_clicks)
$trends_of_clicks
