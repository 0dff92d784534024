-- Count and total per specialty, all specialties, ranked by total.
SELECT physician_specialty, cnt, total,
       CAST(row_number() OVER (ORDER BY total DESC, physician_specialty ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT physician_specialty, count(*) AS cnt, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments GROUP BY physician_specialty)
