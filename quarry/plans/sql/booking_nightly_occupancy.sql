WITH stays AS (
  SELECT hotel, adr, adults + coalesce(children, 0) + coalesce(babies, 0) AS guests,
    stays_in_weekend_nights + stays_in_week_nights AS nights,
    CAST(try_strptime(arrival_date_year || ' ' || trim(arrival_date_month) || ' ' || arrival_date_day_of_month, '%Y %B %d') AS DATE) AS arrival
  FROM hotel_bookings WHERE is_canceled = 0
), nightly AS (
  SELECT hotel, arrival + CAST(unnest(range(nights)) AS INTEGER) AS night, guests, adr FROM stays WHERE arrival IS NOT NULL
)
SELECT hotel, night, count(*) AS rooms, CAST(sum(guests) AS BIGINT) AS guests, sum(adr) AS revenue, sum(adr) / count(*) AS avg_rate
FROM nightly GROUP BY hotel, night
