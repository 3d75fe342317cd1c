WITH rows AS (
  SELECT * FROM hotel_bookings WHERE hotel = 'City Hotel' AND adults > 0
), cuts AS (
  SELECT quantile_disc(lead_time, [1/3, 2/3]) AS lt, quantile_disc(adr, [1/3, 2/3]) AS ad FROM rows
)
SELECT booking_id,
  list_filter([
    'market_segment=' || market_segment,
    'meal=' || meal,
    'customer_type=' || customer_type,
    'lead_time=' || CASE WHEN lead_time IS NULL THEN NULL WHEN lead_time < lt[1] THEN 'low'
                         WHEN lead_time < lt[2] THEN 'mid' ELSE 'high' END,
    'adr=' || CASE WHEN adr IS NULL THEN NULL WHEN adr < ad[1] THEN 'low'
                   WHEN adr < ad[2] THEN 'mid' ELSE 'high' END
  ], lambda i: i IS NOT NULL) AS items
FROM rows, cuts
