-- The rebuilt store is the one that the live app ends up with.
$realtime_app_run
