-- Payments whose payer name contains the text, case-sensitive.
SELECT _id, amount, payer FROM payments WHERE contains(payer, 'Biologics')
