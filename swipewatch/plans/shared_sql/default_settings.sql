SELECT 10::BIGINT AS window_seconds, 4 AS max_transactions, 50 AS radius_km, 10 AS max_places
