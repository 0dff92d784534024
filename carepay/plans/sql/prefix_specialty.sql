-- Key, specialty and amount of payments whose key starts with the prefix.
SELECT _id, physician_specialty, amount FROM payments WHERE starts_with(_id, '48213')
