-- Key and amount of payments whose key starts with the prefix.
SELECT _id, amount FROM payments WHERE starts_with(_id, '48213')
