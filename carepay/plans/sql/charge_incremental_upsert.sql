-- The keyed charges table, which a merge of a later slice into an earlier load must reproduce.
SELECT * FROM charges
