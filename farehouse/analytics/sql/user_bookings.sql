-- uses: booking_clean, search_clean
-- The bookings whose search names a user.
SELECT b.*, user_id FROM booking_clean b JOIN search_clean USING (request_id) WHERE user_id IS NOT NULL
