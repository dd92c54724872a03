-- Rows per extract day against the trailing week's mean and sample deviation.
WITH d AS (SELECT extract_day, COUNT(*) AS rows FROM incident_extract GROUP BY 1),
w AS (SELECT extract_day, rows,
             AVG(rows) OVER (ORDER BY extract_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             STDDEV_SAMP(rows) OVER (ORDER BY extract_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_std
      FROM d)
SELECT *, COALESCE(abs(rows - trailing_mean) > 3 * trailing_std, false) AS anomaly FROM w
