-- Every distinct delivered status event of the feed, landed once.
SELECT DISTINCT feed_id, medical_service_id, status, reason, event_time, received_at FROM status_feed
