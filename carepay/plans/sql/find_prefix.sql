-- Document-style lookup by key prefix: key and amount.
SELECT _id, amount FROM payments WHERE starts_with(_id, '48213')
