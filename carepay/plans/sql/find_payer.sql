-- Key, payer, amount and nature of the payments by one payer.
SELECT _id, payer, amount, nature_of_payment FROM payments WHERE payer = 'Helixor Biologics, Inc.'
