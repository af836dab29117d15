-- Every distinct delivered service of the feed, landed once.
SELECT DISTINCT feed_id, claim_id, service_type, price, sent_at, received_at FROM service_feed
