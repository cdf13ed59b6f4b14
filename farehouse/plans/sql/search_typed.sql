-- uses: delivered_searches
SELECT * EXCLUDE (delivery, broken) FROM delivered_searches WHERE delivery = 1
