WITH clicks AS ($parsed_clicks)
$top_ads_of_clicks
