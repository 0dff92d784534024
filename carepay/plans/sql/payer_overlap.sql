-- Pairs of payers with physicians in common, and the share of them.
WITH reach AS (SELECT DISTINCT payer, physician_id FROM payments WHERE payer IS NOT NULL),
     sizes AS (SELECT payer, count(*) AS n FROM reach GROUP BY payer),
     pairs AS (
       SELECT a.payer AS payer_a, b.payer AS payer_b, count(*) AS shared
       FROM reach a JOIN reach b ON a.physician_id = b.physician_id AND a.payer < b.payer
       GROUP BY ALL)
SELECT payer_a, payer_b, shared, a.n AS physicians_a, b.n AS physicians_b, shared / (a.n + b.n - shared) AS overlap
FROM pairs JOIN sizes a ON a.payer = payer_a JOIN sizes b ON b.payer = payer_b
