SELECT hotel, market_segment, CAST(count(*) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE is_canceled = 1) AS BIGINT) AS canceled,
  count(*) FILTER (WHERE is_canceled = 1) / count(*) AS cancel_share
FROM hotel_bookings
GROUP BY hotel, market_segment
