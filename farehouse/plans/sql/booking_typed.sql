-- uses: delivered_bookings
SELECT * EXCLUDE (delivery, broken) FROM delivered_bookings WHERE delivery = 1
