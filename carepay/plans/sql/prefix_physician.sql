-- Key, physician id and amount of payments whose key starts with the prefix.
SELECT _id, physician_id, amount FROM payments WHERE starts_with(_id, '48213')
