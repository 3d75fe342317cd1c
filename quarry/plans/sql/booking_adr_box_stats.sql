WITH q AS (
  SELECT hotel, reserved_room_type, CAST(count(*) AS BIGINT) AS n,
    quantile_cont(adr, 0.25) AS q1, quantile_cont(adr, 0.5) AS median, quantile_cont(adr, 0.75) AS q3
  FROM hotel_bookings GROUP BY 1, 2
), fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.hotel, f.reserved_room_type, f.n, f.q1, f.median, f.q3,
  min(b.adr) FILTER (WHERE b.adr >= f.lo AND b.adr <= f.hi) AS low_whisker,
  max(b.adr) FILTER (WHERE b.adr >= f.lo AND b.adr <= f.hi) AS high_whisker,
  CAST(count(*) FILTER (WHERE b.adr < f.lo OR b.adr > f.hi) AS BIGINT) AS outliers
FROM fences f JOIN hotel_bookings b ON b.hotel = f.hotel AND b.reserved_room_type = f.reserved_room_type
GROUP BY f.hotel, f.reserved_room_type, f.n, f.q1, f.median, f.q3
