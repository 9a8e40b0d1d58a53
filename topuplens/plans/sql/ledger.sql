-- The latest stored position per (topic, partition).  Used as the view `ledger`.
SELECT topic, "partition", arg_max(next_offset, (updated_at, next_offset)) AS next_offset
FROM offset_ledger GROUP BY topic, "partition"
