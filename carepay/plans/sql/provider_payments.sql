-- Key, hospital name and average total payment of every charge row.
SELECT _id, provider_name, avg_total_payments FROM charges
