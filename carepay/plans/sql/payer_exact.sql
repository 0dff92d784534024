-- Payments by exactly this payer name.
SELECT _id, amount, payer FROM payments WHERE payer = 'Helixor Biologics, Inc.'
