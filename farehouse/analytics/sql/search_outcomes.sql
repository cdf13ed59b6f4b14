-- uses: booking_clean, search_clean
-- Each clean search with its number of bookings.
SELECT *, (SELECT count(*) FROM booking_clean b WHERE b.request_id = s.request_id) AS times_booked FROM search_clean s
