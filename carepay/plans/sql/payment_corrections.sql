-- Payments whose amount changed after first publication, with first and final amounts.
SELECT _id,
       arg_min(amount, (published_at, "partition", "offset", topic)) AS first_amount,
       arg_max(amount, (published_at, "partition", "offset", topic)) AS final_amount,
       count(*) AS messages
FROM parsed_payment_messages WHERE reason IS NULL
GROUP BY _id HAVING count(DISTINCT amount) > 1
