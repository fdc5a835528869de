SELECT 'booking' AS table_name, seq, requested_at, lateness_us FROM (
  SELECT seq, requested_at, epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(requested_at) AS lateness_us
  FROM (SELECT DISTINCT seq, requested_at FROM booking)) WHERE lateness_us > 3600000000
UNION ALL
SELECT 'parking' AS table_name, seq, requested_at, lateness_us FROM (
  SELECT seq, requested_at, epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(requested_at) AS lateness_us
  FROM (SELECT DISTINCT seq, requested_at FROM parking)) WHERE lateness_us > 3600000000
UNION ALL
SELECT 'dining' AS table_name, seq, requested_at, lateness_us FROM (
  SELECT seq, requested_at, epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(requested_at) AS lateness_us
  FROM (SELECT DISTINCT seq, requested_at FROM dining)) WHERE lateness_us > 3600000000
UNION ALL
SELECT 'reception_shift' AS table_name, seq, requested_at, lateness_us FROM (
  SELECT seq, requested_at, epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(requested_at) AS lateness_us
  FROM (SELECT DISTINCT seq, requested_at FROM reception_shift)) WHERE lateness_us > 3600000000
UNION ALL
SELECT 'cleaning_shift' AS table_name, seq, requested_at, lateness_us FROM (
  SELECT seq, requested_at, epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(requested_at) AS lateness_us
  FROM (SELECT DISTINCT seq, requested_at FROM cleaning_shift)) WHERE lateness_us > 3600000000
