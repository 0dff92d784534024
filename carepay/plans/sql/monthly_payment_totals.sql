-- Count and total per calendar month of valid MM/dd/yyyy payment dates.
SELECT CASE WHEN regexp_full_match(date_payment, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN strftime(try_strptime(date_payment, '%m/%d/%Y'), '%Y-%m') END AS month,
       count(*) AS cnt, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total
FROM payments GROUP BY 1
