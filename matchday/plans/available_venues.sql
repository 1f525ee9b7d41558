-- Venues whose status is exactly Y.
SELECT venue_id, venue_name, venue_status FROM venue WHERE venue_status = 'Y'
